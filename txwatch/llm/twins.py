"""Collapse equivalent shingle sets within a cell, so that many texts from one template are compared only once.

A shingle unique to one set in a cell adds to that set's size but not to any intersection. Sets of equal size that
match on all other shingles are *equivalent*: they have the same similarity to any third set. Only one set per
equivalence class, the *representative* (``proxy``), is compared, and its links are propagated to the others.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.partenum import meets_jaccard_threshold
from txwatch.workspace import materialize

_MEMBERSHIP_KEY = ["cell", "doc_id"]
_EQUIVALENCE_KEY = ["cell", "ring", "earlier", "n_shingles", "n_shared", "shared"]


def find_equivalent_sets(
    memberships: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the cell memberships whose set has an equivalent in the same cell.

    Each row has the class representative (``proxy``), the class's total copy count (``all_copies``) and the
    set's number of links within the class (``twin_links``).
    """
    members = memberships.join(shingle_sets.select("doc_id", "shingles"), "doc_id")
    unique_shingle_stats = (
        members.select(*_MEMBERSHIP_KEY, F.explode("shingles").alias("shingle"))
        .groupBy("cell", "shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
        .groupBy(*_MEMBERSHIP_KEY)
        .agg(F.count("*").alias("n_private"), F.bit_xor("shingle").alias("private"))
    )
    # Shingles are hashes, so their XOR is a hash of the set, and a subset can be removed by XORing it again.
    signatures = materialize(
        members.withColumn(
            "whole",
            F.expr("aggregate(shingles, 0L, (total, shingle) -> total ^ shingle)"),
        )
        .drop("shingles")
        .join(unique_shingle_stats, _MEMBERSHIP_KEY, "left")
        .fillna(0, ["n_private", "private"])
        .withColumns(
            {
                "n_shared": F.expr("n_shingles - n_private"),
                "shared": F.expr("whole ^ private"),
            }
        )
        .select("doc_id", "copies", *_EQUIVALENCE_KEY)
    )
    classes = signatures.groupBy(*_EQUIVALENCE_KEY).agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("proxy"),
        F.sum("copies").alias("all_copies"),
    )
    is_linked_in_cell = (F.size("earlier") == 0) & meets_jaccard_threshold(
        F.col("n_shared"), 2 * F.col("n_shingles"), threshold
    )
    intra_class_links = F.when(
        is_linked_in_cell, F.col("all_copies") - F.col("copies")
    ).otherwise(0)
    equivalents = signatures.join(
        materialize(classes.where("size > 1")), _EQUIVALENCE_KEY
    )
    return materialize(
        equivalents.select(
            *_MEMBERSHIP_KEY,
            "proxy",
            "all_copies",
            intra_class_links.alias("twin_links")
        )
    )


def collapse_to_representatives(
    memberships: DataFrame, equivalents: DataFrame
) -> DataFrame:
    """Reduce each equivalence class in ``memberships`` to its representative, with the class's total copy count."""
    collapsed = memberships.join(equivalents, _MEMBERSHIP_KEY, "left").where(
        "proxy IS NULL OR proxy = doc_id"
    )
    return materialize(
        collapsed.withColumn("copies", F.coalesce("all_copies", "copies")).select(
            *memberships.columns
        )
    )


def propagate_links(links: DataFrame, equivalents: DataFrame) -> DataFrame:
    """Propagate the links found among representatives and singleton sets to all class members.

    ``links`` has the columns ``cell``, ``doc_id``, ``root`` and ``n_links``.
    """
    external_links = links.groupBy("cell", F.col("doc_id").alias("proxy")).agg(
        F.sum("n_links").alias("outward")
    )
    propagated = (
        equivalents.join(materialize(external_links), ["cell", "proxy"], "left")
        .fillna(0, "outward")
        .where("twin_links + outward > 0")
        .selectExpr(
            *_MEMBERSHIP_KEY,
            "proxy AS root",
            "twin_links + if(doc_id = proxy, 0, outward) AS n_links"
        )
    )
    return materialize(propagated).unionByName(links)
