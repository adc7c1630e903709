"""Idempotent file commits, keyed by label, so that retrying a step never duplicates data.

Like a streaming checkpoint, this requires a file system with atomic renames and a single writer.
Writes do not list or read existing data outside the buckets they modify.
"""

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.sources import filesystem

BUCKET = "bucket"
BUCKETS = 16


def new_commit_label() -> str:
    """Generate a unique commit label."""
    return uuid4().hex


def _as_struct(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else StructType(list(schema))
    )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class AppendTable:
    """An append-only table with one subdirectory per commit, named after the commit label."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)
        self.file_format = file_format

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return filesystem.exists(self.spark, f"{self.path}/{label}")

    def append(self, df: DataFrame, label: str) -> None:
        """Append the rows atomically. This is a no-op if the label is already committed."""
        if self.has(label):
            return
        # Stage two hidden levels deep, in case a reader's glob matches the first level.
        staging_path = f"{self.path}/_pending/_{new_commit_label()}"
        df.write.save(staging_path, self.file_format)
        filesystem.rename(self.spark, staging_path, f"{self.path}/{label}")

    def read(self, label: str = "") -> DataFrame:
        """Read one commit, or all commits by default. An uncommitted label returns no rows."""
        if not self.has(label):
            return _create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(recursiveFileLookup=True)
        return reader.load(f"{self.path}/{label}", self.file_format, self.schema)


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Compute a row's bucket by hashing its key. Null keys are hashed like any other value."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def collect_buckets(df: DataFrame) -> set[int]:
    """Collect the distinct bucket ids to the driver."""
    return {bucket for (bucket,) in df.select(BUCKET).distinct().collect()}


class BucketedTables:
    """Plain Parquet tables in one directory, partitioned by ``bucket`` and updated together.

    An update stages the new contents of the affected buckets, then applies them with a dynamic
    partition overwrite. If it is interrupted after staging, the next update retries the overwrite.

    ``settings`` define how rows are assigned to buckets and are fixed by the first update.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings: object) -> None:
        self.spark = spark
        self.folder = folder
        self._note = f"{folder}/_last_update"
        self.settings = filesystem.read_metadata(spark, self._note).get(
            "settings", settings
        )

    def buckets(self, name: str) -> set[int]:
        """Return the ids of a table's existing buckets."""
        entries = filesystem.list_names(self.spark, f"{self.folder}/{name}")
        return {
            int(entry.partition("=")[2])
            for entry in entries
            if entry.startswith(f"{BUCKET}=")
        }

    def read(
        self,
        name: str,
        schema: StructType | str,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the given buckets of a table (default: all), with ``bucket`` as the last column."""
        schema = _as_struct(schema).add(BUCKET, "long")
        path = f"{self.folder}/{name}"
        selected = [
            bucket
            for bucket in self.buckets(name)
            if buckets is None or bucket in buckets
        ]
        if not selected:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).options(basePath=path)
        return reader.parquet(*[f"{path}/{BUCKET}={bucket}" for bucket in selected])

    def upserted(
        self, name: str, schema: StructType | str, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the affected buckets with ``df`` upserted on ``keys``, which must be non-null."""
        existing = self.read(name, schema, collect_buckets(df))
        return df.select(*existing.columns).unionByName(
            existing.join(df, list(keys), "left_anti")
        )

    def begin(self, label: str) -> bool:
        """Recover any interrupted update, and return whether ``label`` still needs applying."""
        last_update = filesystem.read_metadata(self.spark, self._note)
        if last_update.get("unfinished"):
            self._overwrite(last_update["label"], last_update["unfinished"])
        return last_update.get("label") != label

    def update(self, label: str, **tables: DataFrame) -> None:
        """For each named table, overwrite the buckets present in its DataFrame."""
        staging_dir = f"_next/{new_commit_label()}"
        for name, df in tables.items():
            df.write.parquet(f"{self.folder}/{staging_dir}/{name}")
        staged_tables = {
            name: (staging_dir, df.schema.jsonValue()) for name, df in tables.items()
        }
        self._record(label, staged_tables)
        self._overwrite(label, staged_tables)
        fs, path = filesystem.resolve_hadoop_path(
            self.spark, f"{self.folder}/{staging_dir}"
        )
        fs.delete(path, True)

    def _overwrite(
        self, label: str, staged_tables: dict[str, tuple[str, dict]]
    ) -> None:
        for name, (staging_dir, schema) in staged_tables.items():
            reader = self.spark.read.schema(StructType.fromJson(schema))
            df = reader.parquet(f"{self.folder}/{staging_dir}/{name}").hint(
                "rebalance", BUCKET
            )
            writer = df.write.options(partitionOverwriteMode="dynamic").partitionBy(
                BUCKET
            )
            writer.parquet(f"{self.folder}/{name}", mode="overwrite")
        self._record(label, {})

    def _record(self, label: str, pending_tables: dict[str, tuple[str, dict]]) -> None:
        metadata = {
            "label": label,
            "unfinished": pending_tables,
            "settings": self.settings,
        }
        filesystem.write_note(self.spark, self._note, metadata)
