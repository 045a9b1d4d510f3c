"""Build packed training sequences from raw documents: clean, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output and the corpus folder. All stages but
the last preserve the input schema and keep ``n_chars`` up to date. Empty input produces empty
output. Run with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.llm.documents import (
    read_corpus,
    restore_input_columns,
    prefix_input_columns,
)
from holderscope.llm.line_dedup import remove_repeated_chunks
from holderscope.llm.mixing import mix_sources
from holderscope.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from holderscope.llm.quality import clean_documents
from holderscope.llm.queries import SEQUENCE_TOKENS, alternating_weights, with_checksums
from holderscope.llm.simhash import drop_near_duplicates
from holderscope.session import create_session
from holderscope.sources.storage import materialize, release_materialized


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents and lines that fail the quality rules, including null and empty documents."""
    cleaned = clean_documents(_prepare_input(docs))
    return _restore_with_text(cleaned.filter("kept"), F.col("clean_text"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove previously seen chunks of lines, and drop documents that become empty as a result."""
    deduplicated = remove_repeated_chunks(_prepare_input(docs))
    return _restore_with_text(
        deduplicated.filter("n_chunks_removed = 0 OR text <> ''"), F.col("text")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample by source weight. Each document appears zero to three times with its original id."""
    return mix_sources(docs, alternating_weights).documents


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Chunk and pack all rows, including duplicates, into pieces with token ids and positions."""
    return pack_pieces(
        with_checksums(tokenize_and_chunk(docs, SEQUENCE_TOKENS)), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the corpus in ``folder``, materializing each stage's output to Parquet."""
    docs = read_corpus(spark, folder)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, folder))
        release_materialized(previous_docs)
    return docs


def _prepare_input(docs: DataFrame) -> DataFrame:
    """Prefix input columns so outputs cannot overwrite them, and add ``doc_id`` and ``text``."""
    return prefix_input_columns(docs).selectExpr(
        "*", "input_doc_id AS doc_id", "input_text AS text"
    )


def _restore_with_text(df: DataFrame, text: Column) -> DataFrame:
    return restore_input_columns(df, text=text, n_chars=F.length(text).cast("long"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the padded sequences to Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    pieces = run(create_session(), args.corpus)
    assemble_sequences(pieces, SEQUENCE_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
