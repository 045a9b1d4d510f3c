"""Tests that top-k search matches brute-force scoring of all pairs."""

import math
import random

import duckdb
import pytest
from pyspark.sql.types import ArrayType

from holderscope.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from holderscope.llm.top_k import exact_top_k, quantize
from holderscope.sources.schemas import BIGINT, DOUBLE, INT, make_schema
from holderscope.sources.storage import create_literal_df
from tests.compare import assert_same_rows

SPARSE_SCHEMA = make_schema(id=BIGINT, terms=ArrayType(INT), weights=ArrayType(BIGINT))
DENSE_SCHEMA = make_schema(vec_id=BIGINT, embedding=ArrayType(DOUBLE))


def brute_force_top_k(queries, corpus, k):
    for query_id, terms, weights in queries:
        query_weights = dict(zip(terms, weights))
        candidates = [
            (
                -sum(query_weights.get(term, 0) * weight for term, weight in zip(*row)),
                row_id,
            )
            for row_id, *row in corpus
            if row_id != query_id
        ]
        for rank, (negated_score, row_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, row_id, -negated_score


@pytest.mark.parametrize(
    "vocabulary, heaviest, k", [(5, 1, 7), (300, 10**8, 7), (9, 3, 500)]
)
def test_top_k_across_tiles_with_ties_and_duplicates(spark, vocabulary, heaviest, k):
    rng = random.Random(vocabulary)
    corpus = [
        (i - 9, terms, [rng.randint(-heaviest, heaviest) for _ in terms])
        for i in range(200)
        for terms in [rng.sample(range(vocabulary), i % 5)]
    ]
    queries = corpus[::2]
    corpus += corpus[:3]
    input_dfs = (
        create_literal_df(spark, rows, SPARSE_SCHEMA) for rows in (queries * 2, corpus)
    )
    top_k_df = exact_top_k(
        *(df.selectExpr("*", "1 AS shard", "2 AS score") for df in input_dfs), k, 70
    )
    assert sorted(top_k_df.collect()) == list(brute_force_top_k(queries, corpus, k))


def test_quantize_drops_invalid_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        (1, [0.5, 0.001, -0.001]),
        (2, []),
        (None, [1.0]),
        *((9, v) for v in invalid_vectors),
    ]
    vectors_df = create_literal_df(spark, rows, DENSE_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS scaled"
    )
    quantized_df = quantize(vectors_df, "vec_id", "embedding", 64)
    assert sorted(quantized_df.collect()) == [(1, [0, 2], [32, -1]), (2, [], [])]


def test_returns_no_rows_without_candidate_pairs(spark):
    one_row_df, empty_df = (
        create_literal_df(spark, rows, SPARSE_SCHEMA) for rows in ([(1, [0], [1])], [])
    )
    for queries_df, corpus_df in (
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, one_row_df),
    ):
        assert exact_top_k(queries_df, corpus_df, 3).collect() == []


def test_nearest_embeddings_on_sample_dataset(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/embeddings.parquet").create_view("embeddings")
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, small), expected)
