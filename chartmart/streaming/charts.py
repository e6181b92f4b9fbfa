"""Structured Streaming jobs over the song chart as it lands.

Rows land in landing order, not chart-day order: about one market-day in
seventy arrives two to twenty days late.  Both jobs read a folder of landed
Parquet files as a file stream and keep their progress in a checkpoint, so a
stopped job restarts where it left off without losing or repeating rows.

* ``ingest_chart_days`` appends raw rows, unchanged, to a table partitioned by
  chart day; the file sink commits each micro-batch exactly once, and late
  rows land in their own day's partition.
* ``weekly_song_streams`` keeps running weekly stream totals per market and
  song.  Each micro-batch merges its rows into a day-level state table
  (one best-ranked row per day, market and URI) for the weeks it touches and
  recomputes those weeks only, so a late row updates exactly its own week.
  Nothing is overwritten: the touched weeks are written anew in a folder of their
  own, and one line in a list of versions, written last, puts it in their place.  A
  job stopped at any moment leaves the old weeks or the new ones.  Replaying a
  micro-batch merges the same rows again and gives the same state.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmart.functions import iso_monday
from chartmart.operators import staging
from chartmart.sources.raw import raw_schema
from chartmart.sources.store import new_build_id


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The song chart as a stream of landed Parquet files (text columns plus
    ``_loaded_at``), oldest files first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(raw_schema("charts_songs_daily"))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def ingest_chart_days(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append every landed row, as is, to a table partitioned by chart day.
    Processes what has landed and stops (``availableNow``)."""
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("date")
        .trigger(availableNow=True)
        .start(table_dir)
    )


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table, day partitions read back as text."""
    return spark.read.schema(raw_schema("charts_songs_daily")).parquet(table_dir)


VERSIONS = "_versions"
VERSIONS_SCHEMA = "version string, weeks array<date>"
DAYS_SCHEMA = (
    "week_start date, country_code string, chart_date date, track_uri string, song_id string, chart_rank int, streams long"
)
WEEKLY_SCHEMA = "week_start date, country_code string, song_id string, weekly_streams long, best_rank int"


def _best_per_day(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("week_start", "country_code", "chart_date", "track_uri", "song_id").orderBy(
        F.col("chart_rank").asc_nulls_last(), F.col("streams").desc_nulls_last()
    )
    return rows.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def _weekly(days: DataFrame) -> DataFrame:
    return days.groupBy("week_start", "country_code", "song_id").agg(
        F.sum("streams").cast("long").alias("weekly_streams"),
        F.min("chart_rank").alias("best_rank"),
    )


def _read_weeks(
    spark: SparkSession, state_dir: str, part: str, schema: str, weeks: list[date] | None = None
) -> DataFrame:
    """The current rows of ``part`` ('days' or 'weekly'), of all ``weeks`` or the given ones."""
    rows = spark.createDataFrame([], schema)
    try:
        versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{state_dir}/{VERSIONS}")
    except AnalysisException as missing:  # nothing was ever stored
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    latest = versions.select("version", F.explode("weeks").alias("week")).groupBy("week").agg(F.max("version").alias("version"))
    if weeks is not None:
        latest = latest.filter(F.col("week").isin(weeks))
    # One short line for each week that has a version.
    for version, its_weeks in latest.groupBy("version").agg(F.collect_list("week")).collect():
        stored = spark.read.schema(schema).parquet(f"{state_dir}/{version}/{part}")
        rows = rows.unionByName(stored.filter(F.col("week_start").isin(its_weeks)))
    return rows


def _list_version(spark: SparkSession, state_dir: str, version: str, weeks: list[date]) -> None:
    """Make a written version the current state of its weeks."""
    row = spark.createDataFrame([(version, weeks)], VERSIONS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{state_dir}/{VERSIONS}")


def weekly_song_streams(
    stream: DataFrame,
    uri_map: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    start_date: str = staging.DEFAULT_START_DATE,
) -> StreamingQuery:
    """Maintain weekly streams and best rank per (week_start, country_code,
    song_id) from the landing stream; ``read_weekly_song_streams`` gives the results.

    Rows are staged and resolved like the daily song layer.  Each micro-batch stores the
    days and totals of the weeks that it touches as a new version below ``state_dir``.
    """
    resolved = (
        staging.staged_song_chart(stream, start_date)
        # Every micro-batch joins anew; broadcasts would send the map through the driver each time.
        .join(uri_map.withColumnRenamed("song_id", "_mapped").hint("merge"), "track_uri", "left")
        .select(
            iso_monday("chart_date").alias("week_start"),
            "country_code",
            "chart_date",
            "track_uri",
            F.coalesce("_mapped", "track_uri").alias("song_id"),
            "chart_rank",
            "streams",
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        # The weeks that one micro-batch touches are few: its days plus late days.
        weeks = [r[0] for r in batch.select("week_start").distinct().collect()]
        if weeks:
            version = new_build_id()
            stored = _read_weeks(spark, state_dir, "days", DAYS_SCHEMA, weeks)
            _best_per_day(batch.unionByName(stored)).write.parquet(f"{state_dir}/{version}/days")
            days = spark.read.schema(DAYS_SCHEMA).parquet(f"{state_dir}/{version}/days")
            _weekly(days).write.parquet(f"{state_dir}/{version}/weekly")
            _list_version(spark, state_dir, version, weeks)
        batch.unpersist()

    return (
        resolved.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_weekly_song_streams(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained weekly totals."""
    return _read_weeks(spark, state_dir, "weekly", WEEKLY_SCHEMA)
