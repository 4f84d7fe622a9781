"""Store token ids on disk as directly addressable codes (DACs), allowing random access without decoding a block.

A store is a directory of shard files and a Parquet ``manifest`` that maps each ``file`` to its ``start`` in the
token stream. A shard contains ``MAGIC``, the 32-bit size of a JSON header, the header (the level ``widths`` and
each section's offset from the header's end) and the sections: the DAC levels, ``doc_ids`` and ``doc_offsets``
(64-bit), and ``symbols`` (32-bit), the token ids by descending frequency. Codes are indices into ``symbols``.

Each task attempt writes unique file names, and only files listed in the manifest belong to the store. A failed
or retried task can therefore leave orphan files, but cannot corrupt the store.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.llm import dac
from txwatch.llm.batches import map_partitions, map_text_partitions
from txwatch.llm.ragged import Ragged, prefix_sums
from txwatch.llm.tokenizing import encoder_for
from txwatch.session import get_shuffle_partitions
from txwatch.sources.files import Location
from txwatch.workspace import materialize, short_lived

MAGIC = b"DACTOK01"
_TEXT_PER_BATCH = 8 * 1024 * 1024
_TOKENS_PER_READ = 1 << 20


class Shard:
    """Random-access reader for an open shard file."""

    def __init__(self, file: pa.NativeFile):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("This is not a token shard.")
        self._header = json.loads(file.read(int.from_bytes(file.read(4), "little")))
        self._file, self._body = file, file.tell()
        self._symbols = self._section("symbols", "<u4")
        self.doc_ids = self._section("doc_ids", "<i8")
        self.doc_offsets = self._section("doc_offsets", "<i8")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"The shard has no tokens from {start} to {stop}.")
        return self._symbols[
            dac.decode(
                self._read, self._header["widths"], int(start), int(stop - start)
            )
        ]

    def _section(self, name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(
            self._read(name, 0, self._header["sections"][name][1]), dtype
        )

    def _read(self, name: str, offset: int, size: int) -> bytes:
        return self._file.read_at(
            size, self._body + self._header["sections"][name][0] + offset
        )


@contextmanager
def open_shard(uri: str) -> Iterator[Shard]:
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        yield Shard(file)


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return ``file``, ``start``, ``n_tokens`` and ``n_documents`` for each shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Read all shards as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers)."""
        shards = self.manifest().repartition(get_shuffle_partitions(self.spark))
        reader = partial(_read_shards, Location(self.spark, self.folder).uri)
        return map_partitions(
            shards, reader, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at global offsets ``[start, stop)``, truncated at the end of the stream."""
        overlapping_shards = self.manifest().where(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        chunks = [np.zeros(0, "<u4")]
        for entry in overlapping_shards.orderBy("start").collect():
            with open_shard(
                (Location(self.spark, self.folder) / entry.file).uri
            ) as shard:
                chunks.append(
                    shard.tokens(
                        max(start - entry.start, 0),
                        min(stop - entry.start, entry.n_tokens),
                    )
                )
        return np.concatenate(chunks)


@short_lived()
def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    order: Sequence[Column | str] = ("doc_id",),
    shard_tokens: int = 1 << 24,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the token ids to a new store, sorted by ``order``.

    ``tokenizer`` is the JSON definition of a ``tokenizers`` tokenizer. ``folder`` must be accessible to PyArrow
    on the executors. A shard is closed once it reaches ``shard_tokens``, and documents never span shards.
    An empty text produces only ``end_id``. Rows with a null id are dropped because they cannot be looked up.
    Duplicate rows are kept, and ties in ``order`` are broken by id and then by a hash of the text.
    """
    location = Location(docs.sparkSession, folder)
    if (location / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a token store.")
    location.make_folder()
    sort_keys = [*order, "doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.where(F.col("doc_id").isNotNull())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    writer = partial(_write_shards, location.uri, tokenizer, end_id, shard_tokens)
    schema = "part int, file string, offset long, n_tokens long, n_documents long"
    shards = materialize(
        map_text_partitions(
            sorted_docs.select("doc_id", "text"), writer, schema, _TEXT_PER_BATCH
        )
    )

    # One row per partition that produced shards.
    partitions = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partitions = partitions.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"),
    )
    manifest = shards.join(partitions, "part").selectExpr(
        "file", "base + offset AS start", "n_tokens", "n_documents"
    )
    manifest.write.parquet((location / "manifest").path)
    return TokenStore(docs.sparkSession, location.path)


def _write_shards(
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    while True:
        doc_ids, encoded_batches, n_tokens = [], [], 0
        while n_tokens < shard_tokens and (batch := next(batches, None)) is not None:
            doc_ids.append(np.array(batch["doc_id"], "<i8"))
            encoded_batches.append(
                _append_end_token(encoder_for(tokenizer).encode(batch["text"]), end_id)
            )
            n_tokens += len(encoded_batches[-1].values)
        if not n_tokens:
            return
        filename = f"shard-{partition_id:06d}-{offset:012d}-{uuid.uuid4().hex}.dac"
        _write_shard(f"{folder}/{filename}", np.concatenate(doc_ids), encoded_batches)
        yield [partition_id], [filename], [offset], [n_tokens], [sum(map(len, doc_ids))]
        offset += n_tokens


def _append_end_token(ids: Ragged, end_id: int) -> Ragged:
    values = ids.values.astype(
        np.promote_types(ids.values.dtype, np.min_scalar_type(end_id)), copy=False
    )
    return Ragged.from_lengths(
        np.insert(values, ids.offsets[1:], end_id), ids.lengths + 1
    )


def _write_shard(uri: str, doc_ids: np.ndarray, encoded_batches: list[Ragged]) -> None:
    n_ids = max(int(ids.values.max()) for ids in encoded_batches) + 1
    frequencies = sum(
        np.bincount(ids.values, minlength=n_ids) for ids in encoded_batches
    )
    symbols = np.argsort(-frequencies, kind="stable")
    id_to_code = np.argsort(symbols).astype(np.min_scalar_type(n_ids))
    codes = np.concatenate([id_to_code[ids.values] for ids in encoded_batches])
    widths = dac.find_optimal_widths(codes)
    sections = {
        "symbols": symbols[: np.count_nonzero(frequencies)].astype("<u4").tobytes(),
        "doc_ids": doc_ids.tobytes(),
        "doc_offsets": prefix_sums(
            np.concatenate([ids.lengths for ids in encoded_batches])
        )
        .astype("<i8")
        .tobytes(),
        **dac.encode(codes, widths),
    }
    offsets = prefix_sums([len(content) for content in sections.values()]).tolist()
    section_index = {
        name: [offset, len(content)]
        for (name, content), offset in zip(sections.items(), offsets)
    }
    header = json.dumps({"widths": widths, "sections": section_index}).encode()
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_output_stream(path) as file:
        file.writelines(
            [MAGIC, len(header).to_bytes(4, "little"), header, *sections.values()]
        )


def _read_shards(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_shard(f"{folder}/{entry['file']}") as shard:
            _, chunk_starts = np.unique(
                shard.doc_offsets[:-1] // _TOKENS_PER_READ, return_index=True
            )
            for start, end in pairwise([*chunk_starts, len(shard.doc_ids)]):
                offsets = shard.doc_offsets[start : end + 1]
                buffers = map(
                    pa.py_buffer,
                    (4 * (offsets - offsets[0]), shard.tokens(offsets[0], offsets[-1])),
                )
                ids = pa.Array.from_buffers(
                    pa.large_binary(), end - start, [None, *buffers]
                )
                yield shard.doc_ids[start:end], entry["start"] + offsets[:-1], np.diff(
                    offsets
                ), ids
