"""Shared conventions and helpers for operators on document tables with ``doc_id`` and ``text``.

- Null text is treated as an empty string.
- Each input row produces one output row, unless the operator is meant to drop or repeat rows.
- When documents are compared, rows with the same id and text count as one document and get the
  same result. Different texts with the same id are different documents, and null ids sort last.
- Other columns pass through regardless of name. An output replaces a column with the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.numbers import or_zero
from holderscope.sources.tables import get_table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ("id", "variant")
MAX_DOC_ID = 2**63 - 1
INPUT_PREFIX = "input_"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in a corpus folder."""
    return spark.read.parquet(get_table_path(folder, name))


def prefix_input_columns(df: DataFrame) -> DataFrame:
    """Prefix every column name with ``input_`` to avoid collisions with intermediate columns."""
    return df.toDF(*(INPUT_PREFIX + name for name in df.columns))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Prefix the input columns and add ``DOC_KEY_COLUMNS``, which identify and order documents."""
    doc_id = F.col("input_doc_id").cast("long")
    key = F.coalesce(doc_id, F.lit(MAX_DOC_ID)), F.hash(
        doc_id.isNull(), text_or_empty()
    )
    return prefix_input_columns(docs).withColumns(dict(zip(DOC_KEY_COLUMNS, key)))


def restore_input_columns(df: DataFrame, /, **outputs: Column) -> DataFrame:
    """Select the input columns under their original names, then add or replace with ``outputs``."""
    inputs = [
        name.removeprefix(INPUT_PREFIX)
        for name in df.columns
        if name.startswith(INPUT_PREFIX)
    ]
    quoted = {name: f"`{INPUT_PREFIX}{name.replace('`', '``')}`" for name in inputs}
    columns = {name.lower(): F.col(quoted[name]).alias(name) for name in inputs}
    columns |= {name: value.alias(name) for name, value in outputs.items()}
    return df.select(*columns.values())


def text_or_empty(column: str | Column = "input_text") -> Column:
    """Coalesce null text to an empty string. Defaults to the prefixed input text column."""
    return F.coalesce(column, F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select a long ``doc_id`` and a non-null ``text``, the schema that Python tasks expect."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty("text").alias("text"),
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, doubling the stride on each pass."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda total, i: total + or_zero(F.get(sums, i - stride))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            index_range(F.length(F.bin(F.array_size(array)))), array, scan_step
        )

    return bind_once(values, scan)


def with_columns_no_inline(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns without letting Catalyst inline them into later filters and lambdas."""
    fields = [value.alias(name) for name, value in columns.items()]
    return df.select("*", F.inline_outer(F.array(F.struct(*fields))))
