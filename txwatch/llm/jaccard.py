"""An exact Jaccard self-join of documents' word shingles, and the groups of near duplicates that it links.

1. Documents with equal sets are one class, and only its leader, the least id, goes on.
2. Leaders are signed by PartEnum. One shuffle of the signatures finds those that two sets share, and
   dismisses every set that has enough to itself to be far from all others.
3. The rest keep only their rarest signatures, which leaves out boilerplate.
4. Sets that still share a signature are compared exactly (``set_links``).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from txwatch.llm.batches import map_texts
from txwatch.llm.corpus import deduplicate_by_id, exclude_documents
from txwatch.llm.hashing import window_hashes
from txwatch.llm.partenum import compute_signatures
from txwatch.llm.ragged import Ragged, occurrence_numbers
from txwatch.llm.set_links import BLOCK_SETS, link_sets
from txwatch.llm.words import Words
from txwatch.session import get_shuffle_partitions
from txwatch.workspace import broadcast_if_small, materialize


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links`` per document.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document becomes a set of 64-bit hashes of
    its shingles of ``shingle_words`` words; a shorter document yields one shingle. Two documents are linked
    when their Jaccard similarity is at least ``threshold``. Documents without words are never linked.
    ``component_id`` is the minimum id in the connected component, and ``n_links`` is the number of direct
    neighbours. Rows with a null id are dropped, and duplicate ids keep the row with the maximum text.

    Each task compares two blocks of about ``block_sets`` sets. Disabling ``count_links`` saves comparisons
    in large components.
    """
    return _find_components(
        deduplicate_by_id(docs.select("doc_id", "text")),
        shingle_words,
        threshold,
        count_links,
        block_sets,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per near-duplicate component: the document with the minimum id, with all its columns."""
    docs = deduplicate_by_id(docs)
    components = _find_components(
        docs.select("doc_id", "text"), shingle_words, threshold, False, BLOCK_SETS
    )
    return exclude_documents(docs, components.where("doc_id != component_id"))


def shingle_sets(texts: pa.StringArray, shingle_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text, in ascending order."""
    word_hashes = Words.split(pc.ascii_lower(texts), ascii_only=True).hashes()
    # Zero-pad every text so that a short text still yields one full shingle.
    starts = word_hashes.offsets[:-1] + shingle_words * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + shingle_words * len(word_hashes), np.int64
    )
    padded[Ragged.ranges(starts, word_hashes.lengths).values] = word_hashes.values
    positions = Ragged.ranges(
        starts,
        np.maximum(word_hashes.lengths - shingle_words + 1, word_hashes.lengths > 0),
    )
    shingles = positions.with_values(
        window_hashes(padded, range(shingle_words))[positions.values]
    )
    for row in shingles:
        row.sort()
    return shingles.where(
        (shingles.places == 0) | (np.diff(shingles.values, prepend=0) != 0)
    )


def _find_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    block_sets: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word."
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    members = _group_identical_sets(docs, shingle_words)
    shared = _find_shared_signatures(
        exclude_documents(docs, members.where("doc_id != leader")),
        shingle_words,
        min_similarity,
    )
    candidates = docs.join(
        broadcast_if_small(shared.select("doc_id")), "doc_id", "left_semi"
    ).join(shared, "doc_id")
    candidates = candidates.join(members.select("doc_id", "copies"), "doc_id")
    schema = "doc_id long, copies long, n_shingles long, shingles array<long>, signatures array<long>"
    sets = materialize(
        map_texts(
            candidates,
            partial(_select_rarest_signatures, shingle_words, min_similarity),
            schema,
        )
    )
    components = link_sets(
        sets, min_similarity, count_links, block_sets
    ).withColumnRenamed("doc_id", "leader")
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "leader").alias("component_id"),
    ]
    if count_links:
        columns.append(
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")
        )
    return members.join(components, "leader", "left").select(*columns)


def _group_identical_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``n_shingles``, plus the minimum id (``leader``) and count (``copies``) of identical sets."""
    schema = "doc_id long, n_shingles long, fingerprint binary"
    fingerprints = materialize(
        map_texts(docs, partial(_compute_fingerprints, shingle_words), schema)
    )
    duplicate_groups = (
        fingerprints.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    members = fingerprints.join(
        materialize(duplicate_groups), "fingerprint", "left"
    ).drop("fingerprint")
    return materialize(
        members.withColumn("leader", F.coalesce("leader", "doc_id")).fillna(1, "copies")
    )


def _compute_fingerprints(shingle_words: int, batch: pa.RecordBatch) -> tuple:
    sets = shingle_sets(batch["text"], shingle_words)
    return (
        batch["doc_id"],
        sets.lengths,
        [xxh3_128_digest(shingles) for shingles in sets],
    )


def _find_shared_signatures(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each candidate set's shared ``signatures`` and their ``frequencies``."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    schema = "lane int, signature array<long>, doc_id array<long>, slack array<int>, repeats array<boolean>"
    packed = map_texts(
        docs, partial(_pack_signatures, shingle_words, threshold, n_partitions), schema
    )
    postings = materialize(
        packed.repartitionById(n_partitions, "lane")
        .select(
            "lane", F.inline(F.arrays_zip("signature", "doc_id", "slack", "repeats"))
        )
        .withColumn(
            "holders", F.count("*").over(Window.partitionBy("signature", "lane"))
        )
        .where("holders > 1 OR repeats")
        .withColumn("n_shared", F.count("*").over(Window.partitionBy("doc_id")))
        .where("n_shared > slack")
        .select("signature", "doc_id")
    )
    counts = materialize(postings.groupBy("signature").count().where("count > 1"))
    by_doc = postings.join(counts, "signature").groupBy("doc_id")
    by_doc = by_doc.agg(F.collect_list(F.struct("signature", "count")).alias("shared"))
    return materialize(
        by_doc.selectExpr(
            "doc_id", "shared.signature AS signatures", "shared.count AS frequencies"
        )
    )


def _pack_signatures(
    shingle_words: int, threshold: Fraction, lanes: int, batch: pa.RecordBatch
) -> tuple:
    """Pack a batch's signatures into one row of arrays per target shuffle partition (``lane``).

    At most two occurrences of a signature per batch go to its hash partition. The rest are flagged as repeats
    and salted by document id, so a hot signature (say, in a third of all documents) does not skew one task.
    """
    signatures = compute_signatures(
        shingle_sets(batch["text"], shingle_words), threshold
    )
    slack = np.full(len(batch), np.iinfo(np.int32).max)
    np.minimum.at(slack, signatures.entry_sets, signatures.slack)
    doc_ids = np.asarray(batch["doc_id"])[signatures.sets]
    is_repeat = occurrence_numbers(signatures.values) >= 2
    partition_ids = (signatures.values + doc_ids * is_repeat) % lanes
    order = np.argsort(partition_ids.astype(np.min_scalar_type(lanes)), kind="stable")
    sizes = np.bincount(partition_ids)
    nonempty_ids = np.flatnonzero(sizes)
    columns = (signatures.values, doc_ids, slack[signatures.sets], is_repeat)
    return nonempty_ids, *(
        Ragged.from_lengths(column[order], sizes[nonempty_ids]).to_arrow()
        for column in columns
    )


def _select_rarest_signatures(
    shingle_words: int, threshold: Fraction, batch: pa.RecordBatch
) -> tuple:
    """Apply prefix filtering: keep the shared signatures among each set's rarest, and drop sets with none."""
    sets = shingle_sets(batch["text"], shingle_words)
    signatures = compute_signatures(sets, threshold)
    shared_indices = pc.index_in(
        pa.array(signatures.values), batch["signatures"].flatten()
    )
    frequencies = np.asarray(
        batch["frequencies"].flatten().take(shared_indices).fill_null(1)
    )
    mask = signatures.needed(frequencies) & (frequencies > 1)
    set_ids = signatures.sets[mask]
    rarest = Ragged.from_lengths(
        signatures.values[mask][np.argsort(set_ids)],
        np.bincount(set_ids, minlength=len(sets)),
    )
    columns = (
        batch["doc_id"],
        batch["copies"],
        pa.array(sets.lengths),
        sets.to_arrow(),
        rarest.to_arrow(),
    )
    return tuple(column.filter(rarest.lengths > 0) for column in columns)
