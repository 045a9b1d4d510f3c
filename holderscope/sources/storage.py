"""Utilities for temporary data and marker files on the cluster's shared storage."""

import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A step's shuffle files are no longer needed once its output is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StoragePath:
    """A file or directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Return the names of the files that match this path as a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path) or ()
        ]

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._files.create(self._path, True).close()

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing one."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    def rename(self, name: str) -> None:
        """Rename the file within its parent directory."""
        if not self._files.rename(
            self._path, self._hadoop_path(self._path.getParent(), name)
        ):
            raise OSError(f"cannot rename {self._path.toString()} to {name}")


class _TempFolder(StoragePath):
    """A temporary directory owned by this application and deleted when it exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = new_temp_path(spark, "rows")
        super().__init__(spark, self.path)

    def fill(self, rows: DataFrame) -> DataFrame:
        materialized = save_parquet(rows, self.path)
        self._files.deleteOnExit(self._path)
        return materialized

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


_temp_folders: WeakKeyDictionary[DataFrame, _TempFolder] = WeakKeyDictionary()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for the actions that run inside the block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holderscope-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/holderscope/{prefix}-{uuid4().hex}"


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the rows and return a DataFrame that reads them back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage once and return a DataFrame backed by those files.

    This truncates the lineage, survives executor loss and gives the optimizer accurate sizes. The
    temporary directory is deleted by :func:`release_materialized` or when the application exits.
    """
    folder = _TempFolder(rows.sparkSession)
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        materialized = folder.fill(rows)
    _temp_folders[materialized] = folder
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed. Other inputs are ignored."""
    for df in dfs:
        if folder := _temp_folders.pop(df, None):
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like :func:`materialize`, but preserve partitions and their row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Checkpoint rows partitioned and sorted by key, so later cogroups on it need no shuffle."""
    # Disable AQE: an adaptive plan does not expose its output partitioning to the checkpoint.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(
            rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if StoragePath(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return create_literal_df(spark, [], schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted coefficients, that needs no Python worker to scan."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
