"""A materialised artist view that is refreshed incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from linernotes.plans.view.build import (
    PROFILE_COLUMNS,
    VERSION_COLUMNS,
    build_artist_view,
)
from linernotes.plans.view.unknown_fields import (
    has_unknown_fields,
    unknown_fields,
    with_unknown_fields,
)
from linernotes.schemas import ARTIST_RECORD, FACT, OTHERS
from linernotes.sources.commits import (
    BUCKET,
    BUCKETS,
    BucketedTables,
    hash_bucket,
    new_commit_label,
)
from linernotes.sources.scratch import materialise, materialise_with_metric

_VERSION_SCHEMA = StructType([ARTIST_RECORD[name] for name in VERSION_COLUMNS]).add(
    OTHERS, "string"
)
_FACT_SCHEMA = StructType(
    [FACT[name] for name in (*PROFILE_COLUMNS, "genre", "instrument")]
)
_FACT_SCHEMA.add(OTHERS, "string")
# A source row holds either one artist version or one fact; the other struct is null.
_SOURCE_ROW_SCHEMA = StructType(
    [
        FACT["id"],
        StructField("version", _VERSION_SCHEMA),
        StructField("fact", _FACT_SCHEMA),
    ]
)


def _build_view(source_rows: DataFrame) -> DataFrame:
    artists, facts = (
        source_rows.filter(F.col(struct_name).isNotNull()).select(
            "id", f"{struct_name}.*"
        )
        for struct_name in ("version", "fact")
    )
    return build_artist_view(artists, facts)


def _to_source_rows(df: DataFrame, struct_name: str) -> DataFrame:
    if OTHERS not in df.columns:
        df = df.withColumn(OTHERS, F.lit(None).cast("string"))
    return df.select(
        "id",
        F.struct(*_SOURCE_ROW_SCHEMA[struct_name].dataType.names).alias(struct_name),
    )


class MaterialisedView:
    """A directory holding the ``view`` Parquet table and its distinct source rows (``ingredients``).

    Both tables are bucketed by id, and a merge rewrites only the affected buckets. A batch that
    introduces a new field or type rewrites the whole view, since all files share one schema.
    Unmatched facts are retained as source rows until their artist record arrives.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS) -> None:
        self._tables = BucketedTables(spark, path, buckets=buckets, fields=[])

    def merge(
        self, artists: DataFrame, facts: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Merge artist records and facts into the view and return row change counts per id."""
        label = label or new_commit_label()
        settings = self._tables.settings
        bucket = hash_bucket("id", settings["buckets"])
        batch = _to_source_rows(artists, "version").unionByName(
            _to_source_rows(facts, "fact"), allowMissingColumns=True
        )
        if not self._tables.begin(label):
            batch = batch.limit(0)
        incoming, affected_buckets = materialise_with_metric(
            batch.distinct().withColumn(BUCKET, bucket), F.collect_set(BUCKET)
        )
        existing = self._tables.read(
            "ingredients", _SOURCE_ROW_SCHEMA, affected_buckets
        )
        combined = existing.withColumn("new", F.lit(False)).union(
            incoming.withColumn("new", F.lit(True))
        )
        merged = materialise(
            combined.groupBy(*existing.columns).agg(F.every("new").alias("new"))
        )

        view = _build_view(merged)
        updated_view, any_unknown = materialise_with_metric(
            view, F.some(has_unknown_fields(view))
        )
        rows_to_write = updated_view
        stored_fields = set(map(tuple, settings["fields"]))
        if any_unknown and (new_fields := unknown_fields(updated_view) - stored_fields):
            settings["fields"] = sorted(stored_fields | new_fields)
            other_buckets = self._tables.buckets("ingredients") - set(affected_buckets)
            rows_to_write = updated_view.union(
                _build_view(
                    self._tables.read("ingredients", _SOURCE_ROW_SCHEMA, other_buckets)
                )
            )
        view_rows = with_unknown_fields(
            rows_to_write.withColumn(BUCKET, bucket), settings["fields"]
        )
        self._tables.update(label, ingredients=merged.drop("new"), view=view_rows)
        changes = diff_views(_build_view(merged.filter(~F.col("new"))), updated_view)
        return changes.filter(F.col("id").isNotNull())

    def read(self) -> DataFrame:
        """Read the stored view, which matches the result of a full rebuild."""
        if not self._tables.buckets("view"):
            return with_unknown_fields(
                _build_view(self._tables.read("ingredients", _SOURCE_ROW_SCHEMA)), []
            )
        return self._tables.spark.read.parquet(f"{self._tables.folder}/view").drop(
            BUCKET
        )


def diff_views(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two views as multisets of rows and count the removed and added rows per id."""
    combined = before.withColumn("_new", F.lit(False)).union(
        after.withColumn("_new", F.lit(True))
    )
    row_counts = combined.groupBy(*after.columns).agg(
        F.count_if(~F.col("_new")).alias("_before"), F.count_if("_new").alias("_after")
    )
    delta = F.col("_after") - F.col("_before")
    counts_by_id = row_counts.groupBy("id").agg(
        F.when(F.sum("_before") == 0, "insert").otherwise("update").alias("change"),
        F.sum("_before").alias("rows_before"),
        F.sum("_after").alias("rows_after"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(delta, F.lit(0))).alias("rows_added"),
    )
    return counts_by_id.filter(F.col("rows_removed") + F.col("rows_added") > 0)
