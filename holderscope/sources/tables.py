"""Read and validate the raw tables in a source folder, each stored as ``<name>.parquet``."""

from collections.abc import Iterable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holderscope.functions.numbers import nan_to_null
from holderscope.sources.schemas import DOUBLE, SOURCE_SCHEMAS


class SchemaError(ValueError):
    """Raised when a required source column is missing or has the wrong type."""


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a source folder."""
    return f"{folder}/{name}.parquet"


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the declared schema of the named source.

    Missing columns are omitted, so a job that needs one fails instead of reading nulls.
    """
    available_cols = {column.lower() for column in spark.read.parquet(path).columns}
    schema = StructType(
        [field for field in SOURCE_SCHEMAS[name] if field.name in available_cols]
    )
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from a source folder."""
    return read_source(spark, get_table_path(folder, name), name)


def cast_to_source_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the source's columns found in ``df``, cast to their declared types, with NaN as null."""
    available_cols = {column.lower() for column in df.columns}
    types = {
        field.name: field.dataType
        for field in SOURCE_SCHEMAS[name]
        if field.name in available_cols
    }
    typed_df = df.select(
        [F.col(column).cast(dtype).alias(column) for column, dtype in types.items()]
    )
    double_cols = [column for column, dtype in types.items() if dtype == DOUBLE]
    return typed_df.withColumns({column: nan_to_null(column) for column in double_cols})


def require_columns(name: str, df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise :class:`SchemaError` if the named source's DataFrame lacks any required column."""
    available_cols = {column.lower() for column in df.columns}
    if missing := [column for column in required_cols if column not in available_cols]:
        raise SchemaError(f"{name} lacks {', '.join(missing)}")


def require_schema(name: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` if any declared column is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} must be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in SOURCE_SCHEMAS[name]
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{name}: " + "; ".join(errors))


class SourceFolder(Mapping[str, DataFrame]):
    """A lazily loaded mapping of raw tables by name, so a job requires only the tables it reads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._open = cache(partial(read_table, spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)
