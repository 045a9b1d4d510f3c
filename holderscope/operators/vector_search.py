"""Approximate nearest neighbours for short dense vectors, with a target recall at any scale.

Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002). Each hash table is sorted
by hash code and split into equal-sized leaves to avoid skew. Two vectors are guaranteed to share a
leaf if their codes have a long enough common prefix, and the probability of that depends on their
angle. Hash tables are added until the miss probability is low enough, as in Aumueller et al.
(2019), "PUFFINN: parameterless and universally fast finding of nearest neighbors".
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holderscope.functions.numbers import dot
from holderscope.operators.joins import aggregate_by_keys
from holderscope.operators.ranking import add_global_row_number
from holderscope.sources.storage import materialize, release_materialized

NUM_HYPERPLANES = 48
HASH_TABLES_PER_PASS = 8
# Compare similarities at this precision so that floating-point noise does not break ties.
DECIMALS = 9
LEAF_RESULT_SCHEMA = (
    "id long, best array<struct<distance: double, neighbour: long>>, sure_after int"
)


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int,
    recall: float = 0.95,
    leaf_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each nonzero ``vector`` by cosine similarity.

    Returns ``id``, ``neighbour``, the pair's exact ``similarity`` and ``rank``. The expected recall
    over the random hash tables is at least ``recall``.
    """
    if not (0 < recall < 1 and leaf_size > 2 * count):
        raise ValueError(
            "recall must lie between 0 and 1, and a leaf must hold twice the count"
        )
    vectors = materialize(
        vectors.filter(dot("vector", "vector") > 0).select("id", "vector")
    )
    num_vectors = vectors.count()
    num_leaves = -(-num_vectors // leaf_size)
    neighbours, miss_prob, iteration = [], 1.0, 0
    while miss_prob > 1 - recall:
        hashed = _compute_lsh_codes(vectors, (seed, iteration))
        leaf_id = F.expr(
            f"(place - 1 - order * {num_vectors}L) * {num_leaves}L div {max(num_vectors, 1)}L"
        )
        by_leaf = hashed.withColumn("leaf", leaf_id).groupBy("order", "leaf")
        results = by_leaf.applyInArrow(
            lambda table: _search_leaf(table, count, num_leaves), LEAF_RESULT_SCHEMA
        )
        previous_neighbours = neighbours
        neighbours = [materialize(_merge_neighbours(results, neighbours, count))]
        release_materialized(*previous_neighbours)
        miss_prob = neighbours[0].agg(F.avg("missed")).first()[0] or 0.0
        iteration = iteration + 1
    release_materialized(vectors)
    return (
        neighbours[0]
        .select("id", F.posexplode("best"))
        .selectExpr(
            "id", "col.neighbour", "1 - col.distance AS similarity", "pos + 1 AS rank"
        )
    )


def _compute_lsh_codes(vectors: DataFrame, seed: tuple[int, int]) -> DataFrame:
    """Return one row per vector and hash table (``order``), with the vector's LSH ``code``."""

    def hash_vectors(column: pa.Array) -> pa.Array:
        matrix = _to_matrix(column)
        shape = (HASH_TABLES_PER_PASS, matrix.shape[1], NUM_HYPERPLANES)
        sign_bits = matrix @ np.random.default_rng(seed).normal(size=shape) > 0
        return pa.array(
            list((sign_bits @ 2 ** np.arange(NUM_HYPERPLANES)).T), pa.list_(pa.int64())
        )

    codes = F.posexplode(F.arrow_udf(hash_vectors, "array<long>")("vector")).alias(
        "order", "code"
    )
    return add_global_row_number(
        vectors.select("*", codes), ["order", "code", "id"], "place"
    )


def _search_leaf(table: pa.Table, count: int, num_leaves: int) -> pa.Table:
    """Find each vector's nearest neighbours (``best``) within a leaf by brute force.

    ``sure_after`` is the hash prefix length at which all matching vectors must be in this leaf.
    """
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    codes = table["code"].to_numpy()
    leaf_id = table["leaf"][0].as_py()
    vectors = _to_matrix(table["vector"])
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    distances = (1 - vectors @ vectors.T).round(DECIMALS)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[
        :, : min(count, len(ids) - 1)
    ]
    neighbours = [
        list(zip(distances[row, indices], ids[indices]))
        for row, indices in enumerate(nearest)
    ]
    prefix_lengths = np.zeros(len(ids), np.int32)
    for boundary_code, has_adjacent_leaf in (
        (codes.min(), leaf_id > 0),
        (codes.max(), leaf_id < num_leaves - 1),
    ):
        if has_adjacent_leaf:
            prefix_lengths = np.maximum(
                prefix_lengths, NUM_HYPERPLANES + 1 - np.frexp(codes ^ boundary_code)[1]
            )
    neighbour_type = pa.struct({"distance": pa.float64(), "neighbour": pa.int64()})
    return pa.table(
        {
            "id": ids,
            "best": pa.array(neighbours, pa.list_(neighbour_type)),
            "sure_after": prefix_lengths,
        }
    )


def _merge_neighbours(
    results: DataFrame, previous_results: list[DataFrame], count: int
) -> DataFrame:
    """Merge new and previous results, keeping each vector's ``count`` nearest neighbours.

    ``missed`` is the probability of missing a neighbour as close as the farthest one kept.
    """
    results = results.withColumn("missed", F.lit(1.0))
    for df in previous_results:
        results = results.unionByName(df, allowMissingColumns=True)
    neighbours = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("best")))), 1, count
    )
    merged = aggregate_by_keys(
        results,
        ["id"],
        best=neighbours,
        missed=F.min("missed"),
        tries=F.collect_list("sure_after"),
    )
    cosine = F.greatest(1 - F.array_max("best.distance"), F.lit(-1.0))
    collision_prob = 1 - F.acos(cosine) / math.pi
    miss_prob = F.aggregate(
        "tries", "missed", lambda acc, num_bits: acc * (1 - collision_prob**num_bits)
    )
    return merged.select("id", "best", miss_prob.alias("missed"))


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
