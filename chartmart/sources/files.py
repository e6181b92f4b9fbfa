"""File and database sources: CSV to Parquet conversion, named views over
Parquet sources, and raw tables through a JDBC connection."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chartmart.sources.raw import RAW_COLUMNS, read_country_seed, read_table, table_path

SOURCE_TABLES = ["charts_songs_daily", "charts_artists_daily", "songs", "artists", "countries"]


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, column types inferred from the text;
    quoted commas and doubled quotes inside quoted fields are kept."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def csv_to_parquet(spark: SparkSession, csv_files: dict[str, str], out_dir: str) -> DataFrame:
    """Convert each CSV file to ``<out_dir>/<name>.parquet`` with inferred
    types, leaving outputs that already exist untouched.

    Returns ``(table_name, row_count, written)``: the data rows of each CSV
    file and whether this run wrote its output.
    """
    parts = []
    for name, path in csv_files.items():
        target = table_path(out_dir, name)
        written = not _exists(spark, target)
        df = read_csv_inferred(spark, path)
        if written:
            df.write.mode("ignore").parquet(target)
        parts.append(
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(written).alias("written")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def parquet_source_views(spark: SparkSession, data_dir: str, tables: list[str] = SOURCE_TABLES) -> DataFrame:
    """Register each raw Parquet source as a temporary view under its own
    name, so that SQL over the warehouse runs unchanged, and report the row
    count of each named view."""
    for name in tables:
        df = (
            read_country_seed(spark, table_path(data_dir, name))
            if name == "countries"
            else read_table(spark, data_dir, name)
        )
        df.createOrReplaceTempView(name)
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def write_raw_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a raw table in a relational database with ``df`` (text columns
    plus ``_loaded_at``), writing in parallel from every partition."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def read_window_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    start_date: str,
    end_date: str,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a raw chart table's window through JDBC with one date-range
    predicate per partition, so every partition is filtered by the database
    and read in parallel.  Dates are ISO text, so ranges compare as text."""
    first, last = date.fromisoformat(start_date), date.fromisoformat(end_date)
    span = (last - first).days + 1
    step = max(1, -(-span // partitions))
    bounds = [(first + timedelta(days=i)).isoformat() for i in range(0, span, step)]
    predicates = [
        f"date >= '{lo}' AND date < '{hi}'" for lo, hi in zip(bounds, bounds[1:])
    ] + [f"date >= '{bounds[-1]}'"]
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return df.select(*RAW_COLUMNS[table], "_loaded_at")


# Reference SQL (DuckDB): the row count of each named source.
PARQUET_SOURCE_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES
)
