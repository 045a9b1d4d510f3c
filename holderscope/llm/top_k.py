"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Each row is a sparse vector: an ``id``, its distinct ``terms`` and their integer ``weights``. The
corpus is partitioned into shards and the queries into blocks, and each shard-block pair (a tile) is
searched independently. Neither side is broadcast, so both may be of any size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holderscope.llm.documents import index_range, with_columns_no_inline
from holderscope.operators.selection import select_max_per_key, select_top_n_per_key

# Small enough for a batch's scores against one shard to fit in the CPU cache.
QUERY_BATCH_SIZE = 32
# Inner products cannot overflow int64 when squared norms are below this limit.
MAX_SQUARED_NORM = 9e18
HIT_SCHEMA = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantize(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Convert dense vectors to sparse rows, quantizing each component x to ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    large enough for a score to overflow. Missing trailing components are treated as zero.
    """
    scaled_df = vectors.select(
        vectors[id_col].cast("long").alias("id"),
        F.transform(vectors[vector_col], lambda x: scale * x.cast("double")).alias(
            "scaled"
        ),
    )
    # The norm check also drops null and NaN components: nulls propagate through the sum, and Spark
    # treats NaN as greater than any number.
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.filter(F.isnotnull("id") & (squared_norm < MAX_SQUARED_NORM))
    quantized_df = with_columns_no_inline(
        valid_df, whole=F.transform("scaled", lambda x: F.floor(x))
    )
    return quantized_df.select(
        "id",
        F.filter(
            index_range(F.size("whole")), lambda term: quantized_df.whole[term] != 0
        ).alias("terms"),
        F.array_remove("whole", 0).alias("weights"),
    )


def exact_top_k(
    queries: DataFrame, corpus: DataFrame, k: int, tile_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Rows with the query's own id are excluded. All others are scored, with zero if they share no
    term, and ties are broken by the smaller id. A query has fewer than ``k`` results only if there
    are too few candidates; if either input is empty, so is the result. Duplicate corpus rows are
    separate candidates, while queries are deduplicated by id, keeping the greatest
    ``(terms, weights)``. Shards and blocks have about ``tile_rows`` rows. Other columns are ignored.
    """
    vector_cols = ["terms", "weights"]
    n_shards, n_blocks = (
        max(1, -(-df.count() // tile_rows)) for df in (corpus, queries)
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            F.pmod(F.hash("id", *vector_cols), F.lit(n_buckets)).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
            *(F.col(name).alias(name) for name in ("id", *vector_cols)),
        ).groupBy("shard", "block")

    unique_queries = select_max_per_key(
        queries.select("id", *vector_cols), ["id"], vector_cols
    )
    tiles = group_by_tile(unique_queries, "block", n_blocks, "shard", n_shards).cogroup(
        group_by_tile(corpus, "shard", n_shards, "block", n_blocks)
    )
    hits = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k),
        "query_id long, id long, score long",
    )
    top_hits = select_top_n_per_key(hits, ["query_id"], [F.desc("score"), "id"], k)
    return top_hits.select("query_id", "rank", "id", "score")


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not (len(block) and len(shard)):
        return HIT_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    corpus_ids = shard["id"].to_numpy()
    max_terms = pc.max(pc.list_value_length(block["terms"])).as_py()
    dtype = (
        np.int32
        if _max_abs_weight(block) * _max_abs_weight(shard) * max_terms < 2**31
        else np.int64
    )
    corpus_postings = _build_inverted_index(shard, dtype)
    hits = []
    for offset in range(0, len(block), QUERY_BATCH_SIZE):
        queries = block.slice(offset, QUERY_BATCH_SIZE)
        query_ids = queries["id"].to_numpy()
        scores = np.zeros((len(shard), len(queries)), dtype)
        _accumulate_scores(
            scores, corpus_postings, _build_inverted_index(queries, dtype)
        )
        scores = np.ascontiguousarray(scores.T)
        query_idx, corpus_idx = _select_top_k(
            scores, query_ids[:, None] != corpus_ids, k
        )
        hits.append(
            pa.table(
                [
                    query_ids[query_idx],
                    corpus_ids[corpus_idx],
                    scores[query_idx, corpus_idx],
                ],
                schema=HIT_SCHEMA,
            )
        )
    return pa.concat_tables(hits)


def _max_abs_weight(vectors: pa.Table) -> int:
    return pc.max(pc.abs(pc.list_flatten(vectors["weights"]))).as_py() or 0


def _build_inverted_index(vectors: pa.Table, dtype: type) -> Postings:
    """Map each term to its posting list of row indices and weights."""
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    flat_terms = terms.flatten().to_numpy()
    order = np.argsort(flat_terms, kind="stable")
    unique_terms, starts = np.unique(flat_terms[order], return_index=True)
    rows_by_term = np.split(pc.list_parent_indices(terms).to_numpy()[order], starts[1:])
    weights_by_term = np.split(
        weights.flatten().to_numpy()[order].astype(dtype), starts[1:]
    )
    return dict(zip(unique_terms.tolist(), zip(rows_by_term, weights_by_term)))


def _accumulate_scores(
    scores: np.ndarray, corpus_postings: Postings, query_postings: Postings
) -> None:
    """Scatter-add the product of corpus and query weights into ``scores`` for each shared term."""
    for term in query_postings.keys() & corpus_postings.keys():
        (corpus_idx, corpus_weights), (query_idx, query_weights) = (
            corpus_postings[term],
            query_postings[term],
        )
        if 8 * len(query_idx) < scores.shape[1]:
            scores[np.ix_(corpus_idx, query_idx)] += np.outer(
                corpus_weights, query_weights
            )
        else:
            # For a common term, a dense update is cheaper than indexing individual columns.
            dense_weights = np.zeros(scores.shape[1], scores.dtype)
            dense_weights[query_idx] = query_weights
            scores[corpus_idx] = scores.take(corpus_idx, axis=0) + np.outer(
                corpus_weights, dense_weights
            )


def _select_top_k(
    scores: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the top k candidate scores per row, breaking ties by lowest column."""
    scores[~candidate_mask] = np.iinfo(scores.dtype).min
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    query_idx, corpus_idx = np.nonzero((scores >= threshold) & candidate_mask)
    order = np.lexsort((-scores[query_idx, corpus_idx], query_idx))
    top_idx = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_idx], corpus_idx[top_idx]
