"""Data-quality checks at every layer of the warehouse.

Each check returns the violating rows (or groups) as a DataFrame, so an empty
result means the check passed, and ``check_counts`` turns any set of checks
into the report rows ``(table_name, check_name, severity, failures)``.  An
'error' stops a run; a 'warn' never does.

Reconciliation checks compare additive totals of a fact with its daily layer
per market-week, because row-level checks alone cannot see silently dropped
rows or streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.functions import iso_monday

ENTRY_STATUSES = ["NEW_ENTRY", "MOVED_UP", "MOVED_DOWN", "NO_CHANGE", "RE_ENTRY"]
RANK_RANGE = (1, 200)


# Raw load gate, over the analysis window of a raw chart.
def raw_window(raw_chart: DataFrame, start_date: str) -> DataFrame:
    """Raw chart rows whose date text is on or after ``start_date``."""
    return raw_chart.filter(F.col("date") >= F.lit(start_date))


def chart_gate(raw_chart: DataFrame, start_date: str) -> DataFrame:
    """One row of four gate counts for a raw chart's window:
    window_not_empty (1 when empty), null_keys, duplicate_positions and
    rank_range.  Rank text that is not an integer fails the job."""
    window = raw_window(raw_chart, start_date)
    rank = F.col("rank").cast("int")
    totals = window.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(
            F.col("date").isNull() | F.col("country").isNull() | F.col("rank").isNull() | F.col("uri").isNull()
        ).alias("null_keys"),
        F.count_if(rank.isNotNull() & ~rank.between(*RANK_RANGE)).alias("rank_range"),
    )
    duplicates = (
        window.groupBy("date", "country", "rank")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("duplicate_positions"))
    )
    return totals.crossJoin(duplicates).select(
        F.when(F.col("_rows") == 0, 1).otherwise(0).cast("long").alias("window_not_empty"),
        F.col("null_keys").cast("long"),
        F.col("duplicate_positions").cast("long"),
        F.col("rank_range").cast("long"),
    )


def duplicate_keys(snapshot: DataFrame, key: str) -> DataFrame:
    """Rows minus distinct non-NULL keys of a snapshot, so NULL keys count."""
    return snapshot.agg(
        (F.count(F.lit(1)) - F.count_distinct(key)).cast("long").alias("duplicate_keys")
    )


def gate_report(table: str, counts: DataFrame, severity: str = "error") -> DataFrame:
    """Unpivot a one-row frame of counts into report rows."""
    return counts.unpivot([], counts.columns, "check_name", "failures").select(
        F.lit(table).alias("table_name"),
        "check_name",
        F.lit(severity).alias("severity"),
        F.col("failures").cast("long"),
    )


# Declared tests of the built warehouse.
def not_null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.filter(cond)


def grain_duplicates(df: DataFrame, grain: list[str], model: str) -> DataFrame:
    """Key values that occur more than once in a declared grain.

    ``key_value`` joins the key's values with '|' (NULL as empty)."""
    key_text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in grain])
    return (
        df.groupBy(*grain)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(model).alias("model"),
            F.lit(",".join(grain)).alias("grain"),
            key_text.alias("key_value"),
            F.col("occurrences").cast("long"),
        )
    )


def orphan_keys(fact: DataFrame, column: str, dim: DataFrame, key: str, relationship: str) -> DataFrame:
    """Distinct non-NULL foreign keys of a fact without a dimension row."""
    missing = fact.filter(F.col(column).isNotNull()).join(
        dim.select(F.col(key).alias(column)), column, "left_anti"
    )
    return missing.groupBy(column).agg(F.count(F.lit(1)).alias("fact_rows")).select(
        F.lit(relationship).alias("relationship"),
        F.col(column).cast("string").alias("value"),
        F.col("fact_rows").cast("long"),
    )


def duplicate_stream_conflicts(staged_chart: DataFrame) -> DataFrame:
    """Same-day duplicate positions of a URI whose stream counts disagree,
    which keeping one position per URI and day assumes never happens."""
    return (
        staged_chart.groupBy("chart_date", "country_code", "track_uri")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("streams").alias("_values"))
        .filter((F.col("_rows") > 1) & (F.col("_values") > 1))
        .select("chart_date", "country_code", "track_uri")
    )


def unmapped_chart_uris(staged_chart: DataFrame, uri_map: DataFrame, limit: int = 100) -> DataFrame:
    """One warning row when more than ``limit`` distinct charted URIs are
    missing from the URI map, else no row."""
    charted = staged_chart.select("track_uri").filter(F.col("track_uri").isNotNull()).distinct()
    missing = charted.join(uri_map.select("track_uri"), "track_uri", "left_anti")
    return (
        missing.agg(F.count(F.lit(1)).alias("unmapped_uris"))
        .filter(F.col("unmapped_uris") > limit)
        .select(F.col("unmapped_uris").cast("long"), F.lit("warn").alias("severity"))
    )


def side_by_side(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Two tables with one row per key as one; a missing side is NULL.  Unlike in a
    full join, rows with a NULL key meet too."""
    values = [c for c in left.columns + right.columns if c not in keys]
    both = left.unionByName(right, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])


def reconcile_song_streams(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Market-weeks whose stream totals differ between the daily song layer
    and the weekly mart; a missing side shows as NULL and counts as 0."""
    d = daily.groupBy("week_start", "country_code").agg(F.sum("streams").cast("long").alias("daily_streams"))
    f = weekly.groupBy("week_start", "country_code").agg(
        F.sum("weekly_streams").cast("long").alias("fact_streams")
    )
    return side_by_side(d, f, ["week_start", "country_code"]).filter(
        F.coalesce("daily_streams", F.lit(0)) != F.coalesce("fact_streams", F.lit(0))
    )


def reconcile_artist_presence(daily_artists: DataFrame, presence: DataFrame) -> DataFrame:
    """Market-weeks whose artist counts or presence points differ between the
    daily artist layer and the presence mart ('global' excluded)."""
    d = (
        daily_artists.filter(F.col("country_code") != "global")
        .withColumn("week_start", iso_monday("chart_date"))
        .groupBy("week_start", "country_code")
        .agg(
            F.count_distinct("artist_uri").alias("daily_artists"),
            F.sum(F.lit(201) - F.col("chart_rank")).cast("long").alias("daily_points"),
        )
    )
    f = presence.groupBy("week_start", "country_code").agg(
        F.count(F.lit(1)).alias("fact_artists"),
        F.sum("presence_points").cast("long").alias("fact_points"),
    )
    zero = F.lit(0)
    return side_by_side(d, f, ["week_start", "country_code"]).filter(
        (F.coalesce("daily_artists", zero) != F.coalesce("fact_artists", zero))
        | (F.coalesce("daily_points", zero) != F.coalesce("fact_points", zero))
    ).select("week_start", "country_code", "daily_artists", "fact_artists", "daily_points", "fact_points")


def reconcile_row_counts(
    daily: DataFrame, weekly: DataFrame, key: str, fact_name: str
) -> DataFrame:
    """One row: distinct (week, market, key) of a daily layer against the
    row count of its weekly fact."""
    expected = daily.select("week_start", "country_code", key).distinct().agg(
        F.count(F.lit(1)).alias("expected")
    )
    actual = weekly.agg(F.count(F.lit(1)).alias("actual"))
    return expected.crossJoin(actual).select(
        F.lit(fact_name).alias("fact"),
        F.col("expected").cast("long"),
        F.col("actual").cast("long"),
        (F.col("expected") == F.col("actual")).alias("passed"),
    )


def entry_status_violations(staged_chart: DataFrame, chart: str) -> DataFrame:
    """Rows per entry status that is not one of the five published values
    (exact and case-sensitive; NULL violates too)."""
    bad = staged_chart.filter(
        F.col("entry_status").isNull() | ~F.col("entry_status").isin(ENTRY_STATUSES)
    )
    return bad.groupBy("entry_status").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(chart).alias("chart"), "entry_status", F.col("row_count").cast("long")
    )


def release_date_floor_violations(song_dim: DataFrame, floor: str = "1900-01-01") -> DataFrame:
    """Songs whose release date lies before ``floor``."""
    return song_dim.filter(F.col("release_date") < F.lit(floor).cast("date")).select(
        "track_uri", "release_date"
    )


def week_start_alignment(weekly: DataFrame, model: str) -> DataFrame:
    """Week starts of a weekly fact that are not Mondays, with row counts."""
    return (
        weekly.filter(F.weekday("week_start") != 0)
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(model).alias("model"), "week_start", F.col("row_count").cast("long"))
    )


def check_counts(checks: list[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Report rows (table_name, check_name, severity, failures) from
    ``(table, check, severity, violations)`` entries; failures counts rows."""
    parts = [
        violations.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.lit(severity).alias("severity"),
            "failures",
        )
        for table, check, severity, violations in checks
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) of the checks over the main warehouse models.
ENTRY_STATUS_VIOLATIONS_SQL = """
SELECT 'songs' AS chart, entry_status, count(*) AS row_count FROM staged_song_chart
WHERE entry_status IS NULL OR entry_status NOT IN ('NEW_ENTRY', 'MOVED_UP', 'MOVED_DOWN', 'NO_CHANGE', 'RE_ENTRY')
GROUP BY entry_status
UNION ALL
SELECT 'artists', entry_status, count(*) FROM staged_artist_chart
WHERE entry_status IS NULL OR entry_status NOT IN ('NEW_ENTRY', 'MOVED_UP', 'MOVED_DOWN', 'NO_CHANGE', 'RE_ENTRY')
GROUP BY entry_status
"""

DUPLICATE_STREAM_CONFLICTS_SQL = """
SELECT chart_date, country_code, track_uri FROM staged_song_chart
GROUP BY chart_date, country_code, track_uri
HAVING count(*) > 1 AND count(DISTINCT streams) > 1
"""

RECONCILE_SONG_STREAMS_SQL = """
WITH d AS (SELECT week_start, country_code, CAST(sum(streams) AS BIGINT) AS daily_streams
           FROM daily_song_chart GROUP BY ALL),
     f AS (SELECT week_start, country_code, CAST(sum(weekly_streams) AS BIGINT) AS fact_streams
           FROM mart_songs_weekly GROUP BY ALL)
SELECT coalesce(d.week_start, f.week_start) AS week_start,
       coalesce(d.country_code, f.country_code) AS country_code, daily_streams, fact_streams
FROM d FULL JOIN f ON d.week_start = f.week_start AND d.country_code IS NOT DISTINCT FROM f.country_code
WHERE coalesce(daily_streams, 0) <> coalesce(fact_streams, 0)
"""

RECONCILE_WEEKLY_ROW_COUNTS_SQL = """
SELECT 'songs' AS fact, e.n AS expected, a.n AS actual, e.n = a.n AS passed
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT week_start, country_code, song_id FROM daily_song_chart)) e,
     (SELECT count(*) AS n FROM mart_songs_weekly) a
UNION ALL
SELECT 'artists', e.n, a.n, e.n = a.n
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT date_trunc('week', chart_date), country_code, artist_uri
                                 FROM daily_artist_chart WHERE country_code <> 'global')) e,
     (SELECT count(*) AS n FROM mart_artist_country_weekly_presence) a
"""

RECONCILE_ARTIST_PRESENCE_SQL = """
WITH d AS (SELECT CAST(date_trunc('week', chart_date) AS DATE) AS week_start, country_code,
                  count(DISTINCT artist_uri) AS daily_artists,
                  CAST(sum(201 - chart_rank) AS BIGINT) AS daily_points
           FROM daily_artist_chart WHERE country_code <> 'global' GROUP BY ALL),
     f AS (SELECT week_start, country_code, count(*) AS fact_artists,
                  CAST(sum(presence_points) AS BIGINT) AS fact_points
           FROM mart_artist_country_weekly_presence GROUP BY ALL)
SELECT coalesce(d.week_start, f.week_start) AS week_start,
       coalesce(d.country_code, f.country_code) AS country_code,
       daily_artists, fact_artists, daily_points, fact_points
FROM d FULL JOIN f ON d.week_start = f.week_start AND d.country_code IS NOT DISTINCT FROM f.country_code
WHERE coalesce(daily_artists, 0) <> coalesce(fact_artists, 0)
   OR coalesce(daily_points, 0) <> coalesce(fact_points, 0)
"""

WEEK_START_ALIGNMENT_SQL = """
SELECT 'build_songs_weekly_mart' AS model, week_start, count(*) AS row_count
FROM mart_songs_weekly WHERE isodow(week_start) <> 1 GROUP BY week_start
UNION ALL
SELECT 'build_artist_presence_mart', week_start, count(*)
FROM mart_artist_country_weekly_presence WHERE isodow(week_start) <> 1 GROUP BY week_start
"""

UNMAPPED_CHART_URIS_SQL = """
SELECT n AS unmapped_uris, 'warn' AS severity
FROM (SELECT count(DISTINCT track_uri) AS n FROM staged_song_chart s
      WHERE track_uri IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM song_uri_map m WHERE m.track_uri = s.track_uri))
WHERE n > 100
"""

RELEASE_DATE_FLOOR_VIOLATIONS_SQL = """
SELECT track_uri, release_date FROM dim_song_earliest_release WHERE release_date < DATE '1900-01-01'
"""
