"""Staging (silver) layer: typed, renamed and cleaned raw rows.

Casts of counters and chart dates are strict, so unparsable text stops the
job instead of silently turning into NULL; only ``release_date`` is lenient,
since the catalogue publishes it at year or month precision.  The analysis
window is tested on the parsed date, so that odd date text stops the job too; a
test of the text before it lets the scan skip files and row groups of older days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.functions import lenient_date, lower_text, null_if_empty, trim_text

DEFAULT_START_DATE = "2025-01-01"


def _window(raw: DataFrame, start_date: str | None) -> DataFrame:
    if start_date is None:
        return raw
    # Text below '2000' is no day of this century as published ('12/31/2025', '1/5/2025'),
    # so it is read and fails to parse instead of being passed over as old.
    maybe_recent = (F.col("date") >= start_date) | (F.col("date") < "2000")
    return raw.filter(maybe_recent).filter(F.col("date").cast("date") >= F.lit(start_date).cast("date"))


def clean_label(c: str = "label"):
    """Trimmed label, NULL when empty or blank."""
    return null_if_empty(trim_text(c))


def staged_song_chart(raw: DataFrame, start_date: str | None = DEFAULT_START_DATE, *also: str) -> DataFrame:
    """Typed song-chart rows from ``start_date`` on, with the raw columns ``also``; repeated
    raw rows stay."""
    return _window(raw, start_date).select(
        F.col("date").cast("date").alias("chart_date"),
        lower_text("country").alias("country_code"),
        F.col("rank").cast("int").alias("chart_rank"),
        F.col("uri").alias("track_uri"),
        F.col("track_name"),
        F.col("artist_names"),
        F.col("artist_uris"),
        clean_label().alias("label"),
        F.col("streams").cast("long").alias("streams"),
        F.col("peak_rank").cast("int").alias("peak_rank"),
        F.nullif(F.col("previous_rank").cast("int"), F.lit(-1)).alias("previous_rank"),
        F.col("days_on_chart").cast("int").alias("days_on_chart"),
        F.col("consecutive_days").cast("int").alias("consecutive_days"),
        F.col("entry_status"),
        F.col("peak_date").cast("date").alias("peak_date"),
        F.col("entry_rank").cast("int").alias("entry_rank"),
        F.col("entry_date").cast("date").alias("entry_date"),
        lenient_date("release_date").alias("release_date"),
        *also,
    )


def staged_artist_chart(raw: DataFrame, start_date: str | None = DEFAULT_START_DATE) -> DataFrame:
    """Typed artist-chart rows from ``start_date`` on; names kept as text."""
    return _window(raw, start_date).select(
        F.col("date").cast("date").alias("chart_date"),
        lower_text("country").alias("country_code"),
        F.col("rank").cast("int").alias("chart_rank"),
        F.col("uri").alias("artist_uri"),
        F.col("artist_name"),
        F.col("peak_rank").cast("int").alias("peak_rank"),
        F.nullif(F.col("previous_rank").cast("int"), F.lit(-1)).alias("previous_rank"),
        F.col("days_on_chart").cast("int").alias("days_on_chart"),
        F.col("consecutive_days").cast("int").alias("consecutive_days"),
        F.col("entry_status"),
        F.col("peak_date").cast("date").alias("peak_date"),
        F.col("entry_rank").cast("int").alias("entry_rank"),
        F.col("entry_date").cast("date").alias("entry_date"),
    )


def staged_songs(raw: DataFrame) -> DataFrame:
    """Typed song catalogue; URI and artist lists stay pipe-separated text."""
    return raw.select(
        "track_uri",
        "track_name",
        "artist_names",
        "artist_uris",
        clean_label().alias("label"),
        lenient_date("release_date").alias("release_date"),
        "all_uris",
    )


def staged_artists(raw: DataFrame) -> DataFrame:
    """Typed artist catalogue; 'N/A' and 'None' are names, not NULLs."""
    return raw.select(
        "artist_uri",
        "artist_name",
        F.col("monthly_listeners").cast("long").alias("monthly_listeners"),
        F.col("monthly_listeners_rank").cast("int").alias("monthly_listeners_rank"),
        F.col("monthly_listeners_peak_rank").cast("int").alias("monthly_listeners_peak_rank"),
        F.col("monthly_listeners_peak_listeners").cast("long").alias("monthly_listeners_peak_listeners"),
    )


# Reference SQL (DuckDB) of the staging models, over the raw tables by name.
# Trimming uses white space plus the Unicode separator class, as the Spark side does.
TRIM_SQL = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
LENIENT_DATE_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}(-[0-9]{{1,2}}-|/[0-9]{{1,2}}/)[0-9]{{1,2}}$') "
    "AND NOT starts_with({c}, '0000') "
    "THEN CAST(try_strptime(replace({c}, '/', '-'), '%Y-%m-%d') AS DATE) END"
)
LOWER_SQL = "lower(replace({c}, 'İ', 'i'))"


def _label_sql(c: str = "label") -> str:
    return f"nullif({TRIM_SQL.format(c=c)}, '')"


STAGED_SONG_CHART_SQL = f"""
SELECT CAST(date AS DATE) AS chart_date,
       {LOWER_SQL.format(c='country')} AS country_code,
       CAST(rank AS INTEGER) AS chart_rank,
       uri AS track_uri, track_name, artist_names, artist_uris,
       {_label_sql()} AS label,
       CAST(streams AS BIGINT) AS streams,
       CAST(peak_rank AS INTEGER) AS peak_rank,
       nullif(CAST(previous_rank AS INTEGER), -1) AS previous_rank,
       CAST(days_on_chart AS INTEGER) AS days_on_chart,
       CAST(consecutive_days AS INTEGER) AS consecutive_days,
       entry_status,
       CAST(peak_date AS DATE) AS peak_date,
       CAST(entry_rank AS INTEGER) AS entry_rank,
       CAST(entry_date AS DATE) AS entry_date,
       {LENIENT_DATE_SQL.format(c='release_date')} AS release_date
FROM charts_songs_daily
WHERE CAST(date AS DATE) >= DATE '{DEFAULT_START_DATE}'
"""

STAGED_ARTIST_CHART_SQL = f"""
SELECT CAST(date AS DATE) AS chart_date,
       {LOWER_SQL.format(c='country')} AS country_code,
       CAST(rank AS INTEGER) AS chart_rank,
       uri AS artist_uri, artist_name,
       CAST(peak_rank AS INTEGER) AS peak_rank,
       nullif(CAST(previous_rank AS INTEGER), -1) AS previous_rank,
       CAST(days_on_chart AS INTEGER) AS days_on_chart,
       CAST(consecutive_days AS INTEGER) AS consecutive_days,
       entry_status,
       CAST(peak_date AS DATE) AS peak_date,
       CAST(entry_rank AS INTEGER) AS entry_rank,
       CAST(entry_date AS DATE) AS entry_date
FROM charts_artists_daily
WHERE CAST(date AS DATE) >= DATE '{DEFAULT_START_DATE}'
"""

STAGED_SONGS_SQL = f"""
SELECT track_uri, track_name, artist_names, artist_uris,
       {_label_sql()} AS label,
       {LENIENT_DATE_SQL.format(c='release_date')} AS release_date,
       all_uris
FROM songs
"""

STAGED_ARTISTS_SQL = """
SELECT artist_uri, artist_name,
       CAST(monthly_listeners AS BIGINT) AS monthly_listeners,
       CAST(monthly_listeners_rank AS INTEGER) AS monthly_listeners_rank,
       CAST(monthly_listeners_peak_rank AS INTEGER) AS monthly_listeners_peak_rank,
       CAST(monthly_listeners_peak_listeners AS BIGINT) AS monthly_listeners_peak_listeners
FROM artists
"""
