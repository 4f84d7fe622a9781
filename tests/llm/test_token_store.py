import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_sentence, table
from txwatch.llm import dac
from txwatch.llm.queries import store_and_audit
from txwatch.llm.token_store import write_tokens
from txwatch.llm.tokenizing import Encoder


def make_section_reader(sections, read_sizes=None):
    def read(name, offset, size):
        if read_sizes is not None:
            read_sizes.append(size)
        return sections[name][offset : offset + size]

    return read


@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9)),
    st.sampled_from([None, [1] * 32, [3, 29], [32]]),
)
def test_dac_round_trips_all_values(values, widths):
    array = np.array(values, np.uint32)
    widths = widths or dac.find_optimal_widths(array)
    read = make_section_reader(dac.encode(array, widths))
    assert dac.decode(read, widths, 0, len(values)).tolist() == values
    assert [
        dac.decode(read, widths, index, 1)[0] for index in range(len(values))
    ] == values


def test_dac_encodes_expected_chunks_bitmaps_and_ranks():
    # In 2-bit chunks: 1 = 01, 6 = 01 10, 3 = 11 and 9 = 10 01.
    assert dac.encode(np.array([1, 6, 3, 9], np.uint32), [2, 2]) == {
        "chunks0": bytes([0b01_11_10_01]),
        "bitmap0": bytes([0b1010]),
        "ranks0": bytes(4),
        "chunks1": bytes([0b10_01]),
    }


def test_dac_compresses_skewed_values_and_reads_few_bytes_per_lookup():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 600_000), 65_535).astype(
        np.uint16
    )
    widths = dac.find_optimal_widths(values)
    sections = dac.encode(values, widths)
    assert sum(map(len, sections.values())) < values.nbytes / 2
    for index in (0, 511, 512, 513, 262_144, 599_999, int(values.argmax())):
        read_sizes = []
        assert (
            dac.decode(make_section_reader(sections, read_sizes), widths, index, 1)
            == values[index]
        )
        assert sum(read_sizes) <= 72 * len(widths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr("txwatch.llm.tokenizing._REMEMBERED_BYTES", 9_000)
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    rng = random.Random(1)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *" " * 20,
        *"\n\n\n",
        "a",
        "the",
        "'s",
        "'",
        "ll",
        "7",
        "!",
        "é",
        "の",
        "°",
        "😀",
        "<|endoftext|>",
    ]
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    random_batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(500)]
        for _ in range(6)
    ]
    for texts in [EDGE_CASE_TEXTS[1:], [""], *random_batches]:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
        ] == expected


def test_multi_shard_store_reads_back_in_order(spark, tmp_path, byte_bpe, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [
        (7 * i - 50, text)
        for i, text in enumerate(
            EDGE_CASE_TEXTS + [random_sentence(rng, 30) for _ in range(60)]
        )
    ]
    rows.append(rows[-1])
    docs_df = table(
        spark,
        [*rng.sample(rows, len(rows)), (None, "no id")],
        "doc_id long, text string",
    )
    store = write_tokens(
        docs_df, str(tmp_path / "a store"), byte_bpe, end_id=2, shard_tokens=200
    )

    tokenizer = Tokenizer.from_str(byte_bpe)
    token_stream = []
    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
            )
        )
        token_stream += token_ids
    (tmp_path / "a store" / "shard-of-a-lost-task.dac").write_bytes(b"DACT")
    assert store.manifest().count() > 8
    assert [
        tuple(row) for row in store.documents().orderBy("start").collect()
    ] == expected
    for start, stop in [
        (0, 1),
        (40, 41),
        (len(token_stream) - 900, len(token_stream) + 5),
    ]:
        assert store.tokens(start, stop).tolist() == token_stream[start:stop]
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, store.folder, byte_bpe, end_id=2)


def test_audit_includes_token_id_checksum(spark):
    audit_rows = (
        store_and_audit(documents(spark, ["Hello world", None]))
        .orderBy("start")
        .collect()
    )
    token_ids = np.array([15496, 995, 2], "<u4")
    assert [tuple(row) for row in audit_rows] == [
        (0, 0, 3, zlib.crc32(token_ids)),
        (1, 3, 1, zlib.crc32(token_ids[2:])),
    ]
