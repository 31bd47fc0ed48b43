"""Find near-duplicate vectors by cosine similarity using sorted random-projection hashes (Charikar, 2002).

Each pass hashes every vector to the signs of 63 random projections, sorts the vectors by hash, and compares each
with a window of its neighbours in that order. The verified pairs from all passes are unioned. Sorting avoids bucket
skew: blocks are assigned by rank, so they are the same size regardless of how the vectors are distributed.

In a dense cluster of near-duplicates, a vector's links do not fit in one window and are too many to enumerate. The
passes only establish the cluster's connectivity, and its links are then counted exactly without being materialized.

The denser a pair's neighbourhood, the more vectors sort between the two in a pass. A small sample of probes is
therefore compared with all vectors first, and the density around them determines the number of passes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.batches import (
    as_matrix,
    list_array,
    lengths_to_offsets,
    ship_package,
)
from kickstand.llm.corpus import deduplicate_by_id, materialize
from kickstand.operators.frames import create_small_df, union_all
from kickstand.operators.graph import connected_components
from kickstand.operators.salting import lookup_join

HASH_BITS = 63
# Number of vectors that one task compares at a time.
BLOCK = 2048
# Number of passes shuffled together, which bounds shuffle disk usage.
PASSES_PER_JOB = 3
# A vector with at least this many links in one pass belongs to a dense cluster, as does every vector it links to.
CROWD = 24
# Bin centres for each probe's cosine similarity histogram.
COSINE_BINS = np.linspace(-1, 1, 201)


@dataclass(frozen=True)
class Search:
    threshold: float = 0.95
    window: int = 512
    # Target probability of finding a pair whose similarity equals the threshold. Recall is higher for closer pairs.
    recall: float = 0.999
    # Maximum number of sampled probes. A dense cluster holding less than 1/probes of the vectors may go unsampled.
    probes: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must be between 0 and 1")
        if not (0 < self.window <= BLOCK and self.probes > 0):
            raise ValueError(f"window must be from 1 to {BLOCK}, and probes at least 1")

    def passes(self, histograms: np.ndarray) -> int:
        """Return the fewest passes that reach the target recall, given per-probe `histograms` over `COSINE_BINS`.

        A pair is compared if its shared hash prefix is long enough to narrow the unlinked vectors down to one window.
        """
        threshold_flip_prob = math.acos(self.threshold) / math.pi
        flip_probs = np.arccos(COSINE_BINS) / math.pi
        # Clamp at twice the threshold angle; any closer and the estimate would tend towards an all-pairs comparison.
        collision_probs = np.where(
            flip_probs > threshold_flip_prob,
            1 - np.maximum(flip_probs, min(2 * threshold_flip_prob, 0.5)),
            0,
        )
        bits = np.arange(1, HASH_BITS, 0.25)
        prefix_lengths = 1 + 0.25 * (
            histograms @ collision_probs[:, None] ** bits > self.window
        ).sum(axis=1)
        miss_probs = 1 - (1 - threshold_flip_prob) ** prefix_lengths
        return next(
            passes
            for passes in itertools.count(1)
            if np.mean(miss_probs**passes) <= 1 - self.recall
        )


DEFAULT_SEARCH_CONFIG = Search()


def cluster_embeddings(
    embeddings: DataFrame, config: Search = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return each vector's `vec_id`, `n_links` to other vectors, and `component_id` (its component's minimum id).

    Only pairs whose double-precision cosine similarity is at least the threshold are linked. Identical vectors are
    deduplicated before the search and are always linked. Vectors of different dimensions are never linked.

    An `embedding` that is null, empty or zero, or contains a null or non-finite value, has no links. Rows with a null
    id are dropped, and duplicate ids keep the maximum vector in sort order. Empty input yields no rows. Other columns
    are not read.
    """
    ship_package(embeddings.sparkSession)
    rows = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )
    distinct = rows.groupBy("embedding").agg(
        F.min("vec_id").alias("point"), F.count("*").alias("copies")
    )
    with_norms = materialize(distinct.withColumn("norm", _norm(F.col("embedding"))))
    points = with_norms.filter((F.col("norm") > 0) & (F.col("norm") < math.inf))

    pairs = _verified_pairs(points, config)
    components = connected_components(pairs.select("point", "other")).toDF(
        "point", "component"
    )
    dense = (
        pairs.filter("in_crowd")
        .select("point")
        .distinct()
        .withColumn("in_crowd", F.lit(True))
    )
    linked = materialize(
        points.join(components, "point")
        .join(dense, "point", "left")
        .fillna({"in_crowd": False})
    )
    counts = _count_sparse_links(pairs, linked).union(
        _count_dense_links(linked.filter("in_crowd"), config.threshold)
    )
    totals = counts.groupBy("point").agg(F.sum("links").alias("links"))

    results = points.join(components, "point", "left").join(totals, "point", "left")
    return lookup_join(rows, results, "embedding", "left").select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
        F.coalesce("component", "point", "vec_id").alias("component_id"),
    )


def _norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def _cosine_histograms(points: DataFrame, count: int, config: Search) -> np.ndarray:
    """Compute each probe's `COSINE_BINS` histogram over all `count` points, without shuffling any vectors."""
    sample_key = F.xxhash64("point", F.lit(config.seed)) / 2.0**64 + 0.5
    # The prefilter keeps enough candidates while avoiding a full-size sample from every partition.
    sampled = (
        points.filter(sample_key <= (2 * config.probes + BLOCK) / count)
        .orderBy(sample_key)
        .limit(config.probes)
    )
    sample = sampled.select("embedding", "norm").toArrow()
    probes = {units.shape[1]: (rows, units) for rows, units in _unit_vectors(sample)}
    shape = (len(sample), len(COSINE_BINS))

    def build_partition_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(math.prod(shape), dtype=np.int64)
        blocks = (
            batch.slice(start, BLOCK)
            for batch in batches
            for start in range(0, len(batch), BLOCK)
        )
        for _, units in itertools.chain.from_iterable(map(_unit_vectors, blocks)):
            if units.shape[1] in probes:
                rows, probe_units = probes[units.shape[1]]
                bin_indices = np.rint(
                    (units @ probe_units.T + 1) / (COSINE_BINS[1] - COSINE_BINS[0])
                ).astype(np.intp)
                totals += np.bincount(
                    (rows * len(COSINE_BINS) + bin_indices).ravel(),
                    minlength=len(totals),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "vectors": totals[totals > 0]}
        )

    cells = points.select("embedding", "norm").mapInArrow(
        build_partition_histograms, "cell bigint, vectors bigint"
    )
    cell_totals = cells.groupBy("cell").agg(F.sum("vectors").alias("vectors")).toArrow()
    return np.bincount(
        cell_totals["cell"], cell_totals["vectors"], math.prod(shape)
    ).reshape(shape)


def _verified_pairs(points: DataFrame, config: Search) -> DataFrame:
    """Return links (`point`, `other`) from all passes. `in_crowd` rows flag a dense point and only add connectivity."""
    count = points.count()
    fits_one_window = count <= config.window + 1
    passes = (
        1
        if fits_one_window
        else config.passes(_cosine_histograms(points, count, config))
    )
    ranks_by_pass = F.sort_array(F.collect_list("rank")).alias("ranks")
    ranks = (
        _rank_by_hash(points, passes, config.seed).groupBy("point").agg(ranks_by_pass)
    )
    # Use one column per job so that each job reads only the ranks for its own passes.
    job_starts = range(0, passes, PASSES_PER_JOB)
    rank_cols = {
        f"ranks_from_{start}": F.slice("ranks", start + 1, PASSES_PER_JOB)
        for start in job_starts
    }
    ranked = materialize(
        points.join(ranks, "point").withColumns(rank_cols).drop("ranks")
    )

    def compare_block(block: pa.Table) -> pa.Table:
        return _link_block(block.sort_by("rank"), config)

    def run_job(rank_col: str) -> DataFrame:
        exploded = ranked.select(
            "point", "embedding", "norm", F.posexplode(rank_col).alias("pass", "rank")
        )
        # Each block overlaps the next by one window.
        current, previous = (
            F.floor((F.col("rank") - offset) / BLOCK) for offset in (0, config.window)
        )
        blocks = exploded.withColumn(
            "block", F.explode(F.array_distinct(F.array(current, previous)))
        )
        groups = blocks.groupBy("pass", "block")
        return materialize(
            groups.applyInArrow(
                compare_block, "point bigint, other bigint, in_crowd boolean"
            )
        )

    return materialize(union_all(map(run_job, rank_cols)).distinct())


def _rank_by_hash(points: DataFrame, passes: int, seed: int) -> DataFrame:
    """Return the `rank` of each `point` per pass, numbered consecutively across passes. Only the hashes are sorted."""

    def compute_hashes(vectors):
        keys = np.zeros((len(vectors), passes), dtype=np.int64)
        for rows, matrix in _group_by_dimension(vectors):
            for pass_index in range(passes):
                planes = np.random.default_rng([seed, pass_index]).normal(
                    size=(matrix.shape[1], HASH_BITS)
                )
                keys[rows, pass_index] = (matrix @ planes > 0) @ (
                    1 << np.arange(HASH_BITS)
                )
        return list_array(keys.ravel(), np.full(len(vectors), passes))

    keys = F.posexplode(
        F.arrow_udf(compute_hashes, "array<bigint>")("embedding")
    ).alias("pass", "key")
    sort_cols = ["pass", "length", "key", "point"]
    hashed = materialize(
        points.select("point", F.size("embedding").alias("length"), keys)
    )
    ordered = hashed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered = ordered.select("point", F.monotonically_increasing_id().alias("row"))
    numbered = materialize(numbered.withColumn("part", F.spark_partition_id()))

    # Row ids are consecutive within a partition, so one offset per partition converts them to global ranks.
    partition_stats = sorted(
        numbered.groupBy("part").agg(F.min("row"), F.count("*")).collect()
    )
    starts = lengths_to_offsets([size for _, _, size in partition_stats]).tolist()
    offsets = [
        (part, start - min_id)
        for (part, min_id, _), start in zip(partition_stats, starts, strict=False)
    ]
    with_offsets = numbered.join(
        F.broadcast(
            create_small_df(points.sparkSession, offsets, "part int, shift bigint")
        ),
        "part",
    )
    return with_offsets.select("point", (F.col("row") + F.col("shift")).alias("rank"))


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning the row indices and matrix of each group."""
    dimensions = np.asarray(pc.list_value_length(vectors))
    groups = (
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    )
    return [(rows, as_matrix(vectors.take(rows))) for rows in groups]


def _unit_vectors(
    points: pa.Table | pa.RecordBatch,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group vectors as in `_group_by_dimension`, dividing each `embedding` by its `norm`."""
    norms = points["norm"].to_numpy()
    return [
        (rows, matrix / norms[rows, None])
        for rows, matrix in _group_by_dimension(points["embedding"])
    ]


def _link_block(block: pa.Table, config: Search) -> pa.Table:
    pair_chunks = []
    for rows, units in _unit_vectors(block):
        for start in range(0, len(rows), config.window):
            cosines = (
                units[start : start + config.window]
                @ units[start : start + 2 * config.window].T
            )
            matches = np.argwhere(cosines >= config.threshold)
            rank_gaps = matches[:, 1] - matches[:, 0]
            pair_chunks.append(
                rows[start + matches[(rank_gaps > 0) & (rank_gaps <= config.window)]]
            )
    pairs = np.concatenate(pair_chunks)

    is_dense = np.bincount(pairs.ravel(), minlength=len(block)) >= min(
        CROWD, config.window
    )
    is_dense_pair = is_dense[pairs].any(axis=1)
    ids = block["point"].to_numpy()
    members = np.flatnonzero(np.bincount(pairs[is_dense_pair].ravel()))
    sparse_pairs = np.sort(ids[pairs[~is_dense_pair]], axis=1)
    root_pairs = np.column_stack(
        [ids[members], ids[_component_roots(pairs[is_dense_pair], len(block))[members]]]
    )
    point, other = np.concatenate([sparse_pairs, root_pairs]).T
    return pa.table(
        {
            "point": point,
            "other": other,
            "in_crowd": np.arange(len(point)) >= len(sparse_pairs),
        }
    )


def _component_roots(pairs: np.ndarray, size: int) -> np.ndarray:
    """Return, for each of `size` rows, the minimum row index in its connected component."""
    roots = np.arange(size)
    while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
    return roots


def _count_sparse_links(pairs: DataFrame, linked_points: DataFrame) -> DataFrame:
    """Return the `links` contributed to each `point` by pairs that are not within a dense cluster."""
    sparse_pairs = pairs.filter(~F.col("in_crowd")).select("point", "other")
    endpoints = linked_points.select("point", "in_crowd", "copies")
    symmetric_pairs = sparse_pairs.union(sparse_pairs.select("other", "point")).join(
        endpoints.drop("copies"), "point"
    )
    enriched_pairs = symmetric_pairs.join(
        endpoints.toDF("other", "other_in_crowd", "links"), "other"
    )
    return enriched_pairs.filter(~(F.col("in_crowd") & F.col("other_in_crowd"))).select(
        "point", "links"
    )


def _count_dense_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count the exact `links` of each `point` within its component's dense cluster, as partial counts to be summed.

    Core points lie within half the threshold angle of the cluster centroid, so they are all linked and only need
    counting. The remaining (rim) points are compared with the whole cluster, two blocks per task.
    """
    members = members.withColumn(
        "unit", F.transform("embedding", lambda value: value / F.col("norm"))
    )
    axes = members.select("component", F.posexplode("unit").alias("axis", "value"))
    sums = axes.groupBy("component", "axis").agg(F.sum("value").alias("value"))
    sums_by_axis = F.sort_array(F.collect_list(F.struct("axis", "value")))
    centroids = sums.groupBy("component").agg(sums_by_axis["value"].alias("mean"))
    products = F.zip_with("unit", "mean", lambda left, right: left * right)
    cosine = F.try_divide(
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x), _norm(F.col("mean"))
    )
    # The margin sends borderline points to explicit comparison, so rounding error cannot put them in the core.
    is_core = F.coalesce(
        cosine >= math.cos(math.acos(threshold) / 2) + 1e-9, F.lit(False)
    ).alias("is_core")
    classified = materialize(
        lookup_join(members, centroids, "component").select(
            "component", "point", "copies", "unit", is_core
        )
    )

    core = F.col("is_core")
    sizes = classified.groupBy("component").agg(
        F.sum(F.when(core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(core) / BLOCK).alias("core_blocks"),
        F.ceil(F.count_if(~core) / BLOCK).alias("rim_blocks"),
    )
    with_sizes = lookup_join(classified, sizes, "component")
    core_links = with_sizes.filter(core).select(
        "point", (F.col("core_copies") - F.col("copies")).alias("links")
    )

    rim_blocks = F.col("rim_blocks")
    point_hash = F.xxhash64("point")
    block = F.when(core, rim_blocks + F.pmod(point_hash, "core_blocks")).otherwise(
        F.pmod(point_hash, rim_blocks)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(core, rim_blocks).otherwise(rim_blocks + F.col("core_blocks")) - 1,
    )
    replicated = (
        with_sizes.filter(rim_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(partners))
    )
    tiles = replicated.withColumn(
        "tile", F.sort_array(F.array("block", "partner"))
    ).groupBy("component", "tile")

    def count_tile_links(tile: pa.Table) -> pa.Table:
        units = as_matrix(tile["unit"])
        blocks = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        left = blocks == blocks.min()
        right = blocks == blocks.max()
        is_link = units[left] @ units[right].T >= threshold
        if left.all():
            is_link = np.triu(is_link, 1)
        links = np.zeros(len(tile), dtype=np.int64)
        links[left] += is_link @ copies[right]
        links[right] += copies[left] @ is_link
        return pa.table({"point": tile["point"], "links": links})

    return core_links.union(
        tiles.applyInArrow(count_tile_links, "point bigint, links bigint")
    )
