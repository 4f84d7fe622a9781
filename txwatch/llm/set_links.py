"""Exact similarity self-join of sets that share signatures, without materializing candidate pairs as rows.

Near-duplicates share most of their signatures, so a per-bucket comparison would evaluate each pair many
times. Overlapping buckets are therefore merged into *cells*, and a set is replicated once per cell.
A large cell is split into blocks, and each pair of blocks is a tile that one task compares by matrix multiplication.

A large cell is divided into three rings by distance from its centre. *Core* sets are linked through the centre and
need no pairwise comparison. *Far* sets are too distant from the centre to link with any core set, so those pairs
are pruned. A large group of near-duplicates thus takes linear time, regardless of how many other texts share a
passage with it. Only the *rim* between the two is compared with the whole cell. When many sets lie outside the
core, equivalent sets are first collapsed to one representative (see ``twins``).
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.llm.batches import map_tiles
from txwatch.llm.partenum import meets_jaccard_threshold
from txwatch.llm.ragged import Ragged
from txwatch.llm.twins import (
    find_equivalent_sets,
    propagate_links,
    collapse_to_representatives,
)
from txwatch.operators.graph import connected_components
from txwatch.session import get_shuffle_partitions
from txwatch.workspace import broadcast_if_small, materialize

BLOCK_SETS = 256
_BLOCK_SHINGLES = 500_000
# Up to this many non-core blocks, direct comparison is cheaper than finding equivalent sets. The result is the same.
_CROWD_BLOCKS = 8
_MATRIX_ENTRIES = 1 << 22
_RINGS = _FAR, _RIM, _CORE = range(3)


def link_sets(
    sets: DataFrame, threshold: Fraction, count_links: bool, block_sets: int
) -> DataFrame:
    """Return ``doc_id``, ``component_id`` and ``n_links`` for each linked set. Unlinked sets may be omitted.

    ``sets`` is a materialized table of ``doc_id``, ``copies``, ``n_shingles``, ``shingles`` and ``signatures``.
    ``n_links`` is the sum of ``copies`` over the linked sets, and is valid only if ``count_links`` is true.
    """
    # Triangle inequality: two sets within half the maximum Jaccard distance of the centre link with each other.
    core_threshold = (1 + threshold) / 2 if count_links else threshold
    memberships = _assign_rings(
        _assign_cells(sets), sets, threshold, core_threshold, block_sets
    )
    non_core_counts = memberships.where(F.col("ring") != _CORE).groupBy("cell").count()
    skewed_cells = non_core_counts.where(F.col("count") > _CROWD_BLOCKS * block_sets)
    if skewed_cells.isEmpty():
        return _merge_tile_links(
            _find_links_in_cells(memberships, sets, threshold, block_sets)
        )
    equivalent_sets = find_equivalent_sets(
        memberships.join(broadcast_if_small(skewed_cells), "cell", "left_semi"),
        sets,
        threshold,
    )
    return _merge_tile_links(
        propagate_links(
            _find_links_in_cells(
                collapse_to_representatives(memberships, equivalent_sets),
                sets,
                threshold,
                block_sets,
            ),
            equivalent_sets,
        )
    )


def _find_links_in_cells(
    memberships: DataFrame, sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return rows of ``cell``, ``doc_id``, the set's local component ``root`` and a partial ``n_links`` count."""
    memberships = memberships.join(_plan_blocks(memberships, block_sets), "cell")
    ring = F.col("ring")
    core_links = memberships.where(ring == _CORE).select(
        "cell",
        "doc_id",
        F.col("centre").alias("root"),
        (F.col("core_copies") - F.col("copies")).alias("n_links"),
    )

    bounds = F.col("ring_bounds")
    block_assignments = memberships.select(
        "doc_id",
        "cell",
        "copies",
        "earlier",
        (
            bounds[ring] + F.pmod(F.xxhash64("doc_id"), bounds[ring + 1] - bounds[ring])
        ).alias("block"),
        F.when(ring == _CORE, bounds[_RIM]).otherwise(0).alias("others_from"),
        F.when(ring == _RIM, bounds[_CORE + 1])
        .otherwise(bounds[_CORE])
        .alias("others_until"),
    )
    tiled = (
        block_assignments.where("others_from < others_until")
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .withColumn(
            "other", F.explode(F.sequence("others_from", F.col("others_until") - 1))
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("others_from", "others_until", "other")
    )
    # Assign a cell's tiles round-robin. Hash partitioning would give some tasks several tiles and others none.
    n_partitions = get_shuffle_partitions(sets.sparkSession)
    partition_id = F.expr(
        f"int(pmod(pmod(cell, {n_partitions}) + high * (high + 1) div 2 + low, {n_partitions}))"
    )
    partitioned = tiled.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    schema = "cell long, doc_id long, root long, n_links long"
    tile_links = map_tiles(
        partitioned,
        ["cell", "low", "high", "task"],
        partial(_compare_tile, threshold),
        schema,
    )
    return materialize(tile_links.unionByName(core_links))


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Return one row per set and ``cell``, where ``earlier`` lists the set's cells keyed by larger buckets.

    A bucket is assigned to the cell of the largest bucket containing any of its sets. This limits cells
    to two hops, so chains of small overlaps do not merge into a single cell.
    """
    postings = sets.select("doc_id", F.explode("signatures").alias("signature"))
    buckets = materialize(postings.groupBy("signature").count().where("count > 1"))
    bucket_cells = materialize(
        postings.join(buckets, "signature")
        .withColumn(
            "largest",
            F.max(F.struct("count", "signature")).over(Window.partitionBy("doc_id")),
        )
        .groupBy("signature")
        .agg(F.max("largest").alias("home"))
    )
    cells = F.sort_array(F.collect_set("home"), asc=False)["signature"]
    return materialize(
        postings.join(bucket_cells, "signature")
        .groupBy("doc_id")
        .agg(cells.alias("cells"), F.count("*").alias("n_buckets"))
        .join(sets.select("doc_id", "copies", "n_shingles"), "doc_id")
        .select("*", F.posexplode("cells").alias("place", "cell"))
        .withColumn("earlier", F.slice("cells", 1, F.col("place")))
        .drop("cells", "place")
    )


def _assign_rings(
    memberships: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    core_threshold: Fraction,
    block_sets: int,
) -> DataFrame:
    """Add the cell's ``centre`` (its set in the most buckets) and each member's ``ring``. Small cells are all rim."""
    large_cells = materialize(
        memberships.groupBy("cell")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("n_buckets", "doc_id"))["doc_id"].alias("centre"),
        )
        .where(F.col("size") > block_sets)
    )
    if large_cells.isEmpty():
        return memberships.withColumns(
            {"centre": F.lit(None).cast("long"), "ring": F.lit(_RIM)}
        )
    centres = materialize(
        large_cells.join(
            sets.selectExpr("doc_id AS centre", "shingles AS central"), "centre"
        )
    )
    intersection_size = F.col("common")
    size_sum = F.col("n_shingles") + F.size("central")
    ring = (
        F.when(
            (F.size("earlier") == 0)
            & meets_jaccard_threshold(intersection_size, size_sum, core_threshold),
            _CORE,
        )
        # The core radius plus the maximum link distance, expressed as a similarity.
        .when(
            meets_jaccard_threshold(
                intersection_size, size_sum, core_threshold + threshold - 1
            ),
            _RIM,
        ).otherwise(_FAR)
    )
    rings = (
        memberships.join(large_cells, "cell", "left_semi")
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .join(centres, "cell")
        .withColumn(
            "common", F.size(F.array_intersect("shingles", "central")).cast("long")
        )
        .select("cell", "doc_id", "centre", ring.alias("ring"))
    )
    return materialize(
        memberships.join(rings, ["cell", "doc_id"], "left").fillna(_RIM, "ring")
    )


def _plan_blocks(memberships: DataFrame, block_sets: int) -> DataFrame:
    """Compute each ring's block id range (``ring_bounds``) per cell. A large set uses several slots in a block."""
    n_slots = F.least(
        F.ceil(F.col("n_shingles") * block_sets / _BLOCK_SHINGLES), F.lit(block_sets)
    )

    def sum_over_ring(value: Column, ring: int) -> Column:
        return F.sum(F.when(F.col("ring") == ring, value).otherwise(0))

    bounds = accumulate(
        (F.ceil(sum_over_ring(n_slots, ring) / block_sets) for ring in _RINGS),
        initial=F.lit(0),
    )
    core_copies = sum_over_ring(F.col("copies"), _CORE).alias("core_copies")
    return materialize(
        memberships.groupBy("cell").agg(
            F.array(*bounds).alias("ring_bounds"), core_copies
        )
    )


def _compare_tile(threshold: Fraction, tile: pa.Table) -> tuple:
    """Return the smallest reachable id and the link count within the tile for each linked set."""
    tile = tile.sort_by("doc_id")
    ids = np.asarray(tile["doc_id"])
    blocks = np.asarray(tile["block"])
    sets = Ragged.from_arrow(tile["shingles"])
    adjacency = meets_jaccard_threshold(
        _intersection_sizes(sets), sets.lengths[:, None] + sets.lengths, threshold
    )
    # Count each pair only once, in one tile of the first cell that contains both sets.
    group_ids = ids if tile["low"][0] == tile["high"][0] else blocks
    adjacency &= (group_ids[:, None] != group_ids) & (
        _intersection_sizes(Ragged.from_arrow(tile["earlier"])) == 0
    )

    roots = np.arange(len(ids))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    n_links = adjacency @ np.asarray(tile["copies"])
    has_links = n_links > 0
    return (
        np.asarray(tile["cell"])[has_links],
        ids[has_links],
        ids[roots[has_links]],
        n_links[has_links],
    )


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute off-diagonal intersection sizes as the incidence matrix times its transpose, in column chunks."""
    order = np.argsort(sets.values)
    _, frequencies = np.unique(sets.values[order], return_counts=True)
    rows = sets.owners[order][np.repeat(frequencies > 1, frequencies)]
    n_columns = np.count_nonzero(frequencies > 1)
    columns = np.repeat(np.arange(n_columns), frequencies[frequencies > 1])
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = _MATRIX_ENTRIES // len(sets)
    for start in range(0, n_columns, chunk_size):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros((len(sets), min(chunk_size, n_columns - start)), np.float32)
        matrix[rows[entries], columns[entries] - start] = 1
        sizes += (matrix @ matrix.T).astype(np.int64)
    return sizes


def _merge_tile_links(tile_links: DataFrame) -> DataFrame:
    """Sum each set's link counts across tiles and merge the per-tile trees into connected components."""
    nodes = materialize(
        connected_components(tile_links.selectExpr("doc_id AS a", "root AS b"))
    )
    component_ids = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    link_counts = tile_links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    components = nodes.join(component_ids, "component").selectExpr(
        "node AS doc_id", "component_id"
    )
    return materialize(link_counts.join(components, "doc_id"))
