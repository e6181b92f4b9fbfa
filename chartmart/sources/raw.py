"""Raw (bronze) tables: their column lists, all-text schemas and readers.

Raw chart and catalogue files arrive with every column as text; the staging
layer owns every cast.  Readers here never infer types, and pick columns by
name so that extra or reordered columns in a file do not shift values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of each raw table in file order, as published by the chart service.
SONG_CHART_COLUMNS = [
    "date", "country", "rank", "uri", "artist_names", "track_name", "label",
    "peak_rank", "previous_rank", "days_on_chart", "streams", "consecutive_days",
    "entry_status", "peak_date", "entry_rank", "entry_date", "release_date", "artist_uris",
]
ARTIST_CHART_COLUMNS = [
    "date", "country", "rank", "uri", "artist_name", "peak_rank", "previous_rank",
    "days_on_chart", "consecutive_days", "entry_status", "peak_date", "entry_rank", "entry_date",
]
SONG_COLUMNS = ["track_uri", "track_name", "artist_names", "artist_uris", "label", "release_date", "all_uris"]
ARTIST_COLUMNS = [
    "artist_uri", "artist_name", "monthly_listeners", "monthly_listeners_rank",
    "monthly_listeners_peak_rank", "monthly_listeners_peak_listeners",
]
COUNTRY_COLUMNS = [
    "name", "alpha_2", "alpha_3", "numeric_code", "iso_3166_2", "region", "sub_region",
    "intermediate_region", "region_code", "sub_region_code", "intermediate_region_code",
]

RAW_COLUMNS = {
    "charts_songs_daily": SONG_CHART_COLUMNS,
    "charts_artists_daily": ARTIST_CHART_COLUMNS,
    "songs": SONG_COLUMNS,
    "artists": ARTIST_COLUMNS,
}
CHART_TABLES = ("charts_songs_daily", "charts_artists_daily")
SNAPSHOT_TABLES = {"songs": "track_uri", "artists": "artist_uri"}
LOADED_AT = "_loaded_at"


def text_schema(columns: list[str], loaded_at: bool = False) -> T.StructType:
    """All-string schema for the given columns, optionally with ``_loaded_at``."""
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    if loaded_at:
        fields.append(T.StructField(LOADED_AT, T.TimestampType(), True))
    return T.StructType(fields)


def raw_schema(table: str) -> T.StructType:
    """Stored schema of a raw table: its text columns plus ``_loaded_at``."""
    return text_schema(RAW_COLUMNS[table], loaded_at=True)


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a stored Parquet table ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(base_dir, table))


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The table's columns of a CSV file, or of a folder of them, as text.

    Every file has a header, and columns are found by their names; more columns than
    the table has are left out, and a missing one fails the read.  Values stay exactly as
    written: white space, leading zeros and backslashes count, quoted fields may hold
    commas, line breaks and doubled quotes, and 'NA' is text.  Only an empty field,
    quoted or not, is NULL.  A line with too few or too many fields fails the job.  Lines
    may end in CR LF; a last field then can't end in a carriage return of its own.

    Since fields may hold line breaks, a file is read by one task; publish large tables
    as several files."""
    options = {
        "header": True, "escape": '"', "multiLine": True, "lineSep": "\n", "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    }
    written = spark.read.options(**options).csv(path).columns
    names = [*written[:-1], written[-1].removesuffix("\r")] if written else []
    missing = [c for c in RAW_COLUMNS[table] if c not in names]
    if missing:
        raise ValueError(f"{path} lacks columns of {table}: {', '.join(missing)}")
    # Files of a folder must agree on their header, or values would move to other columns.
    rows = spark.read.options(**options, enforceSchema=False, columnPruning=False).schema(text_schema(written)).csv(path)
    if names != written:
        rows = rows.toDF(*names).withColumn(names[-1], F.regexp_replace(names[-1], r"\r\z", ""))
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in RAW_COLUMNS[table]])


def read_country_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the country list with every column as text, so that codes keep
    leading zeros and ``NA`` stays a code.  Accepts Parquet or CSV."""
    if path.endswith(".csv"):
        return (
            spark.read.schema(text_schema(COUNTRY_COLUMNS))
            .option("header", True)
            .option("escape", '"')
            .option("nullValue", None)
            .csv(path)
        )
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in COUNTRY_COLUMNS])


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of the warehouse as lazily read DataFrames."""

    charts_songs_daily: DataFrame
    charts_artists_daily: DataFrame
    songs: DataFrame
    artists: DataFrame
    countries: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        """Open ``<base_dir>/<table>.parquet`` for each raw table."""
        return cls(
            charts_songs_daily=read_table(spark, base_dir, "charts_songs_daily"),
            charts_artists_daily=read_table(spark, base_dir, "charts_artists_daily"),
            songs=read_table(spark, base_dir, "songs"),
            artists=read_table(spark, base_dir, "artists"),
            countries=read_country_seed(spark, table_path(base_dir, "countries")),
        )
