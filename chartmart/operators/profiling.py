"""Profiling and lookup queries for investigating the charts.

These answer the questions an analyst asks while cleaning the data: which
artists are listed twice on a day, what an artist's chart histories look
like, one song's daily rows, the newest chart day of a market and how many
rows each raw table holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_artist_rows(
    staged_chart: DataFrame, artist_uri: str | None = None, country: str | None = None
) -> DataFrame:
    """All rows of artists listed more than once on a day in a market, with
    the group size; optionally for one artist and/or one market."""
    rows = staged_chart
    if artist_uri is not None:
        rows = rows.filter(F.col("artist_uri") == F.lit(artist_uri))
    if country is not None:
        rows = rows.filter(F.col("country_code") == F.lit(country))
    day = Window.partitionBy("chart_date", "country_code", "artist_uri")
    return (
        rows.withColumn("rows_that_day", F.count(F.lit(1)).over(day).cast("long"))
        .filter(F.col("rows_that_day") > 1)
        .select(
            "chart_date",
            "country_code",
            "chart_rank",
            "artist_uri",
            "artist_name",
            "entry_date",
            "days_on_chart",
            "rows_that_day",
        )
    )


def artist_history_profile(staged_chart: DataFrame, name_pattern: str, country: str) -> DataFrame:
    """Chart histories of artists whose name matches a SQL LIKE pattern
    (case-sensitive; a plain name matches exactly) in one market."""
    rows = staged_chart.filter(
        (F.col("country_code") == F.lit(country)) & F.col("artist_name").like(name_pattern)
    )
    return rows.groupBy("artist_uri", "entry_date").agg(
        F.min("artist_name").alias("artist_name"),
        F.min("chart_date").alias("first_seen"),
        F.max("chart_date").alias("last_seen"),
        F.count(F.lit(1)).alias("chart_days"),
        F.min("chart_rank").alias("best_rank"),
    )


def collision_summary(staged_chart: DataFrame) -> DataFrame:
    """Per artist and market ever listed twice on a day: a name, the first and
    last such day and the number of such days."""
    doubled = (
        staged_chart.groupBy("chart_date", "country_code", "artist_uri")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("artist_name").alias("_name"))
        .filter(F.col("_rows") > 1)
    )
    return doubled.groupBy("artist_uri", "country_code").agg(
        F.min("_name").alias("artist_name"),
        F.min("chart_date").alias("first_double_day"),
        F.max("chart_date").alias("last_double_day"),
        F.count_distinct("chart_date").alias("double_days"),
    )


def song_chart_history(
    staged_chart: DataFrame, track_name: str, artist_names: str, country: str, lo: str, hi: str
) -> DataFrame:
    """One song's daily rows in a market over a closed date range, found by
    exact track and artist text, same-day duplicates included."""
    return (
        staged_chart.filter(
            (F.col("track_name") == F.lit(track_name))
            & (F.col("artist_names") == F.lit(artist_names))
            & (F.col("country_code") == F.lit(country))
            & F.col("chart_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        )
        .select(
            "chart_date",
            "country_code",
            "chart_rank",
            "track_uri",
            "streams",
            "previous_rank",
            "days_on_chart",
            "entry_status",
        )
        .orderBy("chart_date", "chart_rank")
    )


def latest_chart_rows(raw_chart: DataFrame, country: str, top: int = 20) -> DataFrame:
    """A market's newest raw chart day, positions 1..top in numeric order."""
    market = raw_chart.filter(F.lower("country") == F.lit(country.lower()))
    latest = market.agg(F.max("date").alias("date"))
    rank = F.col("rank").cast("int")
    return (
        market.join(F.broadcast(latest), "date", "inner")
        .filter(rank.between(1, top))
        .orderBy(rank, "uri")
        .select("date", "country", "rank", "uri", "track_name", "artist_names", "streams")
    )


def raw_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each raw table as stored."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_weekly_distinct_songs(daily: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct songs per market-week with the exact row count,
    for dashboards over all markets.

    Uses a mergeable HyperLogLog sketch (Apache DataSketches, ``2**lg_config_k``
    buckets, about 0.8% standard error at the default) whose small-cardinality
    mode keeps the hashed items themselves, so counts in the tens are exact.
    """
    return daily.groupBy("week_start", "country_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("song_id", lg_config_k)).cast("long").alias("distinct_songs"),
        F.count(F.lit(1)).cast("long").alias("chart_rows"),
    )


def most_charted(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """The key with the most rows (ties: smallest key), as one row."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols])
    return (
        rows.filter(present)
        .groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), *key_cols)
        .limit(1)
        .drop("_n")
    )


# Reference SQL (DuckDB) of the profiling lookups that take no data-derived parameter.
RAW_ROW_COUNTS_SQL = """
SELECT 'charts_songs_daily' AS table_name, count(*) AS row_count FROM charts_songs_daily
UNION ALL SELECT 'charts_artists_daily', count(*) FROM charts_artists_daily
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
"""

LATEST_CHART_ROWS_SQL = """
SELECT date, country, rank, uri, track_name, artist_names, streams
FROM charts_songs_daily
WHERE lower(country) = 'ee'
  AND date = (SELECT max(date) FROM charts_songs_daily WHERE lower(country) = 'ee')
  AND CAST(rank AS INTEGER) BETWEEN 1 AND 20
"""

DUPLICATE_ARTIST_ROWS_SQL = """
SELECT chart_date, country_code, chart_rank, artist_uri, artist_name, entry_date, days_on_chart,
       rows_that_day
FROM (SELECT *, count(*) OVER (PARTITION BY chart_date, country_code, artist_uri) AS rows_that_day
      FROM staged_artist_chart)
WHERE rows_that_day > 1
"""

COLLISION_SUMMARY_SQL = """
SELECT artist_uri, country_code, min(name) AS artist_name, min(chart_date) AS first_double_day,
       max(chart_date) AS last_double_day, count(DISTINCT chart_date) AS double_days
FROM (SELECT chart_date, country_code, artist_uri, min(artist_name) AS name
      FROM staged_artist_chart GROUP BY chart_date, country_code, artist_uri HAVING count(*) > 1)
GROUP BY artist_uri, country_code
"""

# The profiled subjects by default: the most-charted song and artist name of 'ee'.
SONG_CHART_HISTORY_SQL = """
WITH s AS (
  SELECT track_name, artist_names FROM staged_song_chart
  WHERE country_code = 'ee' AND track_name IS NOT NULL AND artist_names IS NOT NULL
  GROUP BY track_name, artist_names ORDER BY count(*) DESC, track_name, artist_names LIMIT 1
)
SELECT c.chart_date, c.country_code, c.chart_rank, c.track_uri, c.streams, c.previous_rank,
       c.days_on_chart, c.entry_status
FROM staged_song_chart c JOIN s ON c.track_name = s.track_name AND c.artist_names = s.artist_names
WHERE c.country_code = 'ee'
  AND c.chart_date BETWEEN DATE '2025-01-01' AND (SELECT max(CAST(date AS DATE)) + 1 FROM charts_songs_daily)
"""

ARTIST_HISTORY_PROFILE_SQL = """
WITH n AS (
  SELECT artist_name FROM staged_artist_chart
  WHERE country_code = 'ee' AND artist_name IS NOT NULL
  GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1
)
SELECT artist_uri, entry_date, min(artist_name) AS artist_name, min(chart_date) AS first_seen,
       max(chart_date) AS last_seen, count(*) AS chart_days, min(chart_rank) AS best_rank
FROM staged_artist_chart
WHERE country_code = 'ee' AND artist_name LIKE (SELECT artist_name FROM n)
GROUP BY artist_uri, entry_date
"""
