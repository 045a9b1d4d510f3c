"""Queries that run each operator with production settings on the full tables in a corpus folder.

Results are compact reports for comparing runs, with digests in place of texts and token ids.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.llm.documents import read_corpus
from holderscope.llm.line_dedup import remove_repeated_chunks
from holderscope.llm.mixing import Weights, mix_sources
from holderscope.llm.packing import tokenize_and_chunk, pack_pieces
from holderscope.llm.quality import clean_documents
from holderscope.llm.simhash import find_near_duplicate_groups
from holderscope.llm.suffix_dedup import remove_repeated_passages
from holderscope.llm.token_counts import count_tokens
from holderscope.llm.top_k import exact_top_k, quantize
from holderscope.llm.toxicity import fit_toxicity, score_toxicity
from holderscope.sources.storage import materialize

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 512
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
NUM_FOLDS = 5

# DuckDB equivalent of :func:`nearest_embeddings`, used as a reference in tests.
NEAREST_EMBEDDINGS_SQL = f"""
WITH whole AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def alternating_weights(sources: list[str | None]) -> Weights:
    """Assign the production weights to sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics from removing duplicate passages of at least 100 bytes."""
    return remove_repeated_passages(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    return mix_sources(read_corpus(spark, folder), alternating_weights).usage


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text after removing chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(_read_texts(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = with_checksums(
        tokenize_and_chunk(read_corpus(spark, folder), SEQUENCE_TOKENS)
    )
    return pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of each chunk's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return byte and token counts per document, flagging documents over the token limit."""
    counts = count_tokens(read_corpus(spark, folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th vector by quantized inner product."""
    vectors = read_corpus(spark, folder, "embeddings")
    quantized = materialize(quantize(vectors, "vec_id", "embedding", VECTOR_SCALE))
    queries = quantized.filter(F.col("id") % QUERY_STRIDE == 0)
    return exact_top_k(queries, quantized, NUM_NEIGHBOURS).withColumnRenamed(
        "id", "vec_id"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding one fold's texts and labels out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = _read_texts(spark, folder)
    labels = read_corpus(spark, folder, "labels").filter(~held_out)
    # Negative labels are only used to estimate the class prior.
    [(prior,)] = labels.select(F.avg((F.col("toxic") == 1).cast("int"))).collect()
    model = fit_toxicity(
        docs.filter(~held_out), labels.filter("toxic = 1"), prior or 0.0
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``kept`` flag and the underlying quality metrics."""
    return clean_documents(_read_texts(spark, folder)).drop("text", "clean_text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder).select("doc_id", "text")
