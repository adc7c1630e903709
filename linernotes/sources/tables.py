"""Snapshot tables: Parquet copies of the catalogue, the graph, the topics and the landed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.schemas import TABLES

# Default reference year for computing the ages of living people in snapshot queries.
SNAPSHOT_YEAR = 2021


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a snapshot directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read Parquet from any location using the named table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(location)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one table from a snapshot directory."""
    return read_table(spark, table_path(data_dir, name), name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables from a snapshot directory."""
    return [load_table(spark, data_dir, name) for name in names]


def get_snapshot_version(spark: SparkSession, location: str) -> int | None:
    """Return a fingerprint that changes when a snapshot file is added, removed or rewritten."""
    files = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "modificationTime", "length"))
    ).first()[0]


def harvest_inputs(data_dir: str) -> dict[str, str]:
    """Return the arguments for running a harvest job against a snapshot directory."""
    return {
        "inbox": table_path(data_dir, "inbox_files"),
        "layout": "table",
        "playlists": table_path(data_dir, "playlists"),
        "catalog": table_path(data_dir, "artist_catalog"),
    }


def stream_parquet(
    spark: SparkSession, location: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet file or directory tree as a stream, regardless of file age."""
    # The file source requires a directory unless the path is a glob pattern.
    parent, slash, name = location.rstrip("/").rpartition("/")
    # By default Spark ignores files that are a week older than the newest one it has seen.
    reader_options = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **options}
    reader = spark.readStream.schema(schema).options(**reader_options)
    return reader.parquet(f"{parent}{slash}{{{name}}}")
