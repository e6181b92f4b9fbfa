"""Questions and reconciliation over the archived star schema.

``ArchivedWarehouse`` builds the archived layers lazily from the raw tables
for one window start and one ``as_of`` date.  The questions rank songs by heat
score, artists by presence score, label groups by Top-10 placements, stream
breakouts and release-cohort longevity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmart.functions import iso_monday, round_half_away, round_ratio
from chartmart.functions.exprs import sort_key, sort_key_value
from chartmart.operators import archived, cleaning, staging
from chartmart.operators.archived import UNKNOWN, week_monday_of_key
from chartmart.operators.quality import side_by_side
from chartmart.plans.questions import select_by_name
from chartmart.sources.raw import RawTables


@dataclass
class ArchivedWarehouse:
    """Layers of the archived schema over one set of raw tables."""

    raw: RawTables
    window_start: str
    as_of: str

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, window_start: str, as_of: str) -> "ArchivedWarehouse":
        return cls(RawTables.from_dir(spark, base_dir), window_start, as_of)

    @cached_property
    def staged_songs(self) -> DataFrame:
        return staging.staged_songs(self.raw.songs)

    @cached_property
    def canonical_song_rows(self) -> DataFrame:
        staged = staging.staged_song_chart(self.raw.charts_songs_daily, self.window_start)
        return archived.canonical_song_rows(staged, cleaning.song_uri_map(self.staged_songs))

    @cached_property
    def staged_artist_chart(self) -> DataFrame:
        return staging.staged_artist_chart(self.raw.charts_artists_daily, self.window_start)

    @cached_property
    def song_chart_positions(self) -> DataFrame:
        return archived.song_chart_positions(self.canonical_song_rows)

    @cached_property
    def artist_chart_positions(self) -> DataFrame:
        return archived.artist_chart_positions(self.staged_artist_chart)

    @cached_property
    def dim_song(self) -> DataFrame:
        return archived.dim_song_earliest_release(self.staged_songs, self.canonical_song_rows, self.as_of)

    @cached_property
    def dim_artist(self) -> DataFrame:
        return archived.dim_artist_charted(staging.staged_artists(self.raw.artists), self.staged_artist_chart)

    @cached_property
    def dim_label(self) -> DataFrame:
        return archived.dim_label_groups(self.canonical_song_rows)

    @cached_property
    def dim_date(self) -> DataFrame:
        return archived.dim_date_keyed(self.window_start, self.as_of, self.raw.songs.sparkSession)

    @cached_property
    def fact_song_weekly(self) -> DataFrame:
        return archived.fact_song_weekly(self.song_chart_positions, self.dim_song)

    @cached_property
    def fact_artist_weekly(self) -> DataFrame:
        return archived.fact_artist_weekly(self.artist_chart_positions)


def _full_week(fact: DataFrame, country: str) -> DataFrame:
    """The market's latest week in which some song charted all seven days."""
    return (
        fact.filter((F.col("country_code") == F.lit(country)) & (F.col("days_on_chart") == 7))
        .agg(F.max("week_date_key").alias("week_date_key"))
    )


def _week_bounds():
    monday = week_monday_of_key()
    return monday.alias("week_start_date"), F.date_add(monday, 6).alias("week_end_date")


def hottest_by_heat_score(fact: DataFrame, song_dim: DataFrame, country: str = "ee", top: int = 10) -> DataFrame:
    """Songs with the highest heat score in the market's latest full week."""
    week = _full_week(fact, country)
    return (
        fact.filter(F.col("country_code") == F.lit(country))
        .join(F.broadcast(week), "week_date_key", "inner")
        .join(song_dim.select("track_uri", "track_name", "primary_artist_name"), "track_uri", "inner")
        .orderBy(F.col("heat_score").desc_nulls_last(), "track_uri")
        .limit(top)
        .select(
            *_week_bounds(),
            "track_name",
            "primary_artist_name",
            "best_rank",
            "weekly_streams",
            "days_on_chart",
            "days_with_streams",
            round_half_away(F.col("stream_growth_wow") * 100, 1).alias("growth_vs_last_week_pct"),
            "heat_score",
        )
    )


def artist_presence_trailing_year(
    fact: DataFrame, artist_dim: DataFrame, artist_name: str | DataFrame, as_of: str, top: int = 10
) -> DataFrame:
    """Where an artist name is strongest over the 52 weeks before ``as_of``,
    per URI and market, dense-ranked by rank points within each URI.
    ``artist_name`` may also be a one-column DataFrame of names."""
    uris = select_by_name(artist_dim, artist_name)
    since = F.date_sub(F.lit(as_of).cast("date"), 364)
    rows = fact.filter(
        (F.col("country_code") != "global") & (week_monday_of_key() >= since)
    ).join(uris, "artist_uri", "inner")
    summed = rows.groupBy("artist_uri", "artist_name", "country_code").agg(
        F.sum("days_on_chart").cast("long").alias("days_on_chart"),
        F.sum("days_top20").cast("long").alias("days_top20"),
        F.min("best_rank").alias("best_rank"),
        round_ratio(F.sum("rank_sum"), F.sum("days_on_chart"), 2).alias("avg_rank"),
        F.sum("rank_points").cast("long").alias("rank_points"),
        round_half_away(F.sum("presence_score"), 4).alias("presence_score"),
    )
    w = Window.partitionBy("artist_uri").orderBy(F.col("rank_points").desc_nulls_last())
    return (
        summed.withColumn("presence_rank", F.dense_rank().over(w).cast("long"))
        .orderBy("presence_rank", "country_code", "artist_uri")
        .limit(top)
        .select(
            "presence_rank",
            "artist_name",
            "country_code",
            "days_on_chart",
            "days_top20",
            "best_rank",
            "avg_rank",
            "rank_points",
            "presence_score",
        )
    )


def top10_labels_last_quarter(fact: DataFrame, label_dim: DataFrame, as_of: str, top: int = 10) -> DataFrame:
    """Label groups with the most distinct Top-10 (song, market) placements in
    weeks whose Monday lies in the last finished calendar quarter."""
    quarter = F.trunc(F.lit(as_of).cast("date"), "quarter")
    q_start, q_end = F.add_months(quarter, -3), F.date_sub(quarter, 1)
    monday = week_monday_of_key()
    placements = (
        fact.filter(
            (F.col("days_top10") > 0)
            & (F.col("country_code") != "global")
            & (F.col("label_name_norm") != UNKNOWN)
            & monday.between(q_start, q_end)
        )
        .join(label_dim.select("label_name_norm", "label_group"), "label_name_norm", "inner")
        .select("label_group", "track_uri", "country_code")
        .distinct()
    )
    return (
        placements.groupBy("label_group")
        .agg(
            F.count(F.lit(1)).alias("top10_song_country_placements"),
            F.count_distinct("track_uri").alias("top10_songs"),
            F.count_distinct("country_code").alias("countries"),
        )
        .orderBy(
            F.col("top10_song_country_placements").desc(), F.col("countries").desc(), "label_group"
        )
        .limit(top)
        .select(
            q_start.alias("quarter_start"),
            q_end.alias("quarter_end"),
            "label_group",
            "top10_song_country_placements",
            "top10_songs",
            "countries",
        )
    )


def country_breakouts(
    fact: DataFrame, song_dim: DataFrame, country: str = "ee", min_streams: int = 5000, top: int = 10
) -> DataFrame:
    """Biggest stream gains in the market's latest full week among songs that
    were absent or below the Top 20 last week, above a stream floor."""
    week = _full_week(fact, country)
    rows = (
        fact.filter(F.col("country_code") == F.lit(country))
        .join(F.broadcast(week), "week_date_key", "inner")
        .filter(
            (~F.col("charted_prev_week") | (F.col("prev_week_best_rank") > 20))
            & (F.col("weekly_streams") >= min_streams)
        )
        .join(song_dim.select("track_uri", "track_name", "primary_artist_name"), "track_uri", "inner")
    )
    return (
        rows.orderBy(F.col("stream_gain_wow").desc_nulls_last(), "track_uri")
        .limit(top)
        .select(
            *_week_bounds(),
            "track_name",
            "primary_artist_name",
            F.when(F.col("charted_prev_week"), F.col("prev_week_best_rank").cast("string"))
            .otherwise(F.lit("not on chart"))
            .alias("position_last_week"),
            F.col("best_rank").alias("best_rank_this_week"),
            "prev_week_streams",
            "weekly_streams",
            "stream_gain_wow",
            round_half_away(F.col("stream_growth_wow") * 100, 1).alias("growth_pct"),
        )
    )


def release_cohort_longevity(
    fact: DataFrame, song_dim: DataFrame, min_songs: int = 50, top: int = 15
) -> DataFrame:
    """How songs released early enough fare in their first 13 weeks, per
    market with at least ``min_songs`` such songs."""
    monday = week_monday_of_key()
    bounds = fact.agg(F.min(monday).alias("_first"), F.max(monday).alias("_last"))
    cohort = song_dim.crossJoin(F.broadcast(bounds)).filter(
        F.col("release_date").between(F.col("_first"), F.date_sub("_last", 91))
    ).select("track_uri")
    per_song = (
        fact.filter(
            (F.col("country_code") != "global") & F.col("weeks_since_release").between(0, 12)
        )
        .join(cohort, "track_uri", "left_semi")
        .groupBy("country_code", "track_uri")
        .agg(
            F.count_distinct("week_date_key").alias("weeks_on_chart_13"),
            F.min("weeks_since_release").alias("weeks_to_first_chart"),
            sort_key_value(F.min(sort_key("best_rank", "weeks_since_release")), 1).alias("weeks_to_peak"),
            F.min("best_rank").alias("best_rank"),
        )
    )
    return (
        per_song.groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("songs"),
            round_ratio(F.sum("weeks_on_chart_13"), F.count("weeks_on_chart_13"), 2).alias("avg_weeks_on_chart"),
            F.median("weeks_on_chart_13").cast("double").alias("median_weeks_on_chart"),
            round_ratio(F.sum("weeks_to_first_chart"), F.count("weeks_to_first_chart"), 2).alias("avg_weeks_release_to_first_chart"),
            round_ratio(F.sum("weeks_to_peak"), F.count("weeks_to_peak"), 2).alias("avg_weeks_release_to_peak"),
            round_half_away(F.avg("best_rank"), 1).alias("avg_best_rank"),
        )
        .filter(F.col("songs") >= min_songs)
        .orderBy(F.col("avg_weeks_on_chart").desc(), "country_code")
        .limit(top)
    )


def archived_reconciliation_report(wh: ArchivedWarehouse) -> DataFrame:
    """Row and stream reconciliation of the archived facts with their daily
    positions, plus the calendar's Monday start, one row per check."""
    song_pos = wh.song_chart_positions.withColumn("week_date_key", F.date_format(iso_monday("chart_date"), "yyyyMMdd").cast("int"))
    artist_pos = wh.artist_chart_positions.withColumn("week_date_key", F.date_format(iso_monday("chart_date"), "yyyyMMdd").cast("int"))

    def row_gap(name: str, daily: DataFrame, key: str, fact: DataFrame) -> DataFrame:
        expected = daily.select("week_date_key", "country_code", key).distinct().agg(F.count(F.lit(1)).alias("e"))
        actual = fact.agg(F.count(F.lit(1)).alias("a"))
        return expected.crossJoin(actual).select(
            F.lit(name).alias("check_name"), F.abs(F.col("e") - F.col("a")).alias("failures")
        )

    daily_streams = song_pos.groupBy("week_date_key", "country_code").agg(
        F.coalesce(F.sum("streams"), F.lit(0)).alias("d")
    )
    fact_streams = wh.fact_song_weekly.groupBy("week_date_key", "country_code").agg(
        F.coalesce(F.sum("weekly_streams"), F.lit(0)).alias("f")
    )
    stream_gap = (
        side_by_side(daily_streams, fact_streams, ["week_date_key", "country_code"])
        .filter(F.coalesce("d", F.lit(0)) != F.coalesce("f", F.lit(0)))
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("song_streams").alias("check_name"), "failures")
    )
    calendar = wh.dim_date.agg(F.min("full_date").alias("first")).select(
        F.lit("calendar_monday").alias("check_name"),
        F.when(F.weekday("first") != 0, 1).otherwise(0).cast("long").alias("failures"),
    )
    report = (
        row_gap("song_rows", song_pos, "track_uri", wh.fact_song_weekly)
        .unionByName(row_gap("artist_rows", artist_pos, "artist_uri", wh.fact_artist_weekly))
        .unionByName(stream_gap)
        .unionByName(calendar)
    )
    return report.select("check_name", F.lit("error").alias("severity"), F.col("failures").cast("long"))


# Reference SQL (DuckDB) of the archived questions, over the archived models by
# name; ``as_of`` is the day after the latest song-chart day.
_MONDAY = "CAST(strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE)"
_AS_OF = "(SELECT max(CAST(date AS DATE)) + 1 FROM charts_songs_daily)"

HOTTEST_BY_HEAT_SCORE_SQL = f"""
WITH wk AS (SELECT max(week_date_key) AS k FROM fact_song_weekly WHERE country_code = 'ee' AND days_on_chart = 7)
SELECT {_MONDAY.format(k='f.week_date_key')} AS week_start_date, {_MONDAY.format(k='f.week_date_key')} + 6 AS week_end_date,
       d.track_name, d.primary_artist_name, f.best_rank, f.weekly_streams, f.days_on_chart,
       f.days_with_streams, round(f.stream_growth_wow * 100 * 10) / 10 + 0.0 AS growth_vs_last_week_pct,
       f.heat_score
FROM fact_song_weekly f JOIN wk ON f.week_date_key = wk.k
JOIN dim_song_earliest_release d ON d.track_uri = f.track_uri
WHERE f.country_code = 'ee'
ORDER BY f.heat_score DESC NULLS LAST, f.track_uri
LIMIT 10
"""

COUNTRY_BREAKOUTS_SQL = f"""
WITH wk AS (SELECT max(week_date_key) AS k FROM fact_song_weekly WHERE country_code = 'ee' AND days_on_chart = 7)
SELECT {_MONDAY.format(k='f.week_date_key')} AS week_start_date, {_MONDAY.format(k='f.week_date_key')} + 6 AS week_end_date,
       d.track_name, d.primary_artist_name,
       CASE WHEN f.charted_prev_week THEN CAST(f.prev_week_best_rank AS VARCHAR) ELSE 'not on chart' END
         AS position_last_week,
       f.best_rank AS best_rank_this_week, f.prev_week_streams, f.weekly_streams, f.stream_gain_wow,
       round(f.stream_growth_wow * 100 * 10) / 10 + 0.0 AS growth_pct
FROM fact_song_weekly f JOIN wk ON f.week_date_key = wk.k
JOIN dim_song_earliest_release d ON d.track_uri = f.track_uri
WHERE f.country_code = 'ee' AND (NOT f.charted_prev_week OR f.prev_week_best_rank > 20)
  AND f.weekly_streams >= 5000
ORDER BY f.stream_gain_wow DESC NULLS LAST, f.track_uri
LIMIT 10
"""

TOP10_LABELS_LAST_QUARTER_SQL = f"""
WITH q AS (
  SELECT CAST(date_trunc('quarter', {_AS_OF}) AS DATE) AS q
), b AS (
  SELECT CAST(q - INTERVAL 3 MONTH AS DATE) AS qs, q - 1 AS qe FROM q
), p AS (
  SELECT DISTINCT l.label_group, f.track_uri, f.country_code
  FROM fact_song_weekly f JOIN dim_label_groups l ON l.label_name_norm = f.label_name_norm, b
  WHERE f.days_top10 > 0 AND f.country_code <> 'global' AND f.label_name_norm <> '(unknown)'
    AND {_MONDAY.format(k='f.week_date_key')} BETWEEN b.qs AND b.qe
)
SELECT b.qs AS quarter_start, b.qe AS quarter_end, p.label_group,
       count(*) AS top10_song_country_placements, count(DISTINCT p.track_uri) AS top10_songs,
       count(DISTINCT p.country_code) AS countries
FROM p, b
GROUP BY b.qs, b.qe, p.label_group
ORDER BY top10_song_country_placements DESC, countries DESC, p.label_group
LIMIT 10
"""

RELEASE_COHORT_LONGEVITY_SQL = f"""
WITH f AS (
  SELECT *, {_MONDAY.format(k='week_date_key')} AS monday FROM fact_song_weekly
), b AS (
  SELECT min(monday) AS fw, max(monday) AS lw FROM f
), cohort AS (
  SELECT track_uri FROM dim_song_earliest_release, b WHERE release_date BETWEEN fw AND lw - 91
), s AS (
  SELECT country_code, track_uri, count(DISTINCT week_date_key) AS w13,
         min(weeks_since_release) AS wf,
         arg_min(weeks_since_release, (best_rank, weeks_since_release)) AS wp,
         min(best_rank) AS br
  FROM f
  WHERE country_code <> 'global' AND weeks_since_release BETWEEN 0 AND 12
    AND track_uri IN (SELECT track_uri FROM cohort)
  GROUP BY country_code, track_uri
)
SELECT country_code, count(*) AS songs, round(sum(w13) * 100 / count(w13)) / 100 AS avg_weeks_on_chart,
       CAST(median(w13) AS DOUBLE) AS median_weeks_on_chart,
       round(sum(wf) * 100 / count(wf)) / 100 AS avg_weeks_release_to_first_chart,
       round(sum(wp) * 100 / count(wp)) / 100 AS avg_weeks_release_to_peak,
       round(avg(br) * 10) / 10 AS avg_best_rank
FROM s GROUP BY country_code HAVING count(*) >= 50
ORDER BY avg_weeks_on_chart DESC, country_code
LIMIT 15
"""

ARTIST_PRESENCE_TRAILING_YEAR_SQL = f"""
WITH nm AS (
  SELECT a.artist_name
  FROM (SELECT artist_uri, sum(rank_points) AS t FROM fact_artist_weekly GROUP BY artist_uri) p
  JOIN dim_artist_charted a ON a.artist_uri = p.artist_uri
  WHERE a.artist_name IS NOT NULL
  ORDER BY p.t DESC, p.artist_uri LIMIT 1
), r AS (
  SELECT f.*, a.artist_name FROM fact_artist_weekly f JOIN dim_artist_charted a ON a.artist_uri = f.artist_uri
  WHERE a.artist_name IN (SELECT artist_name FROM nm) AND f.country_code <> 'global'
    AND {_MONDAY.format(k='f.week_date_key')} >= {_AS_OF} - 364
), g AS (
  SELECT artist_uri, artist_name, country_code,
         CAST(sum(days_on_chart) AS BIGINT) AS days_on_chart, CAST(sum(days_top20) AS BIGINT) AS days_top20,
         min(best_rank) AS best_rank,
         round(sum(rank_sum)::DOUBLE * 100 / sum(days_on_chart)) / 100 AS avg_rank,
         CAST(sum(rank_points) AS BIGINT) AS rank_points,
         round(sum(presence_score) * 10000) / 10000 AS presence_score
  FROM r GROUP BY artist_uri, artist_name, country_code
)
SELECT dense_rank() OVER (PARTITION BY artist_uri ORDER BY rank_points DESC) AS presence_rank,
       artist_name, country_code, days_on_chart, days_top20, best_rank, avg_rank, rank_points, presence_score
FROM g
ORDER BY presence_rank, country_code, artist_uri
LIMIT 10
"""

ARCHIVED_RECONCILIATION_REPORT_SQL = f"""
WITH sp AS (
  SELECT CAST(strftime(date_trunc('week', chart_date), '%Y%m%d') AS INTEGER) AS k, country_code,
         track_uri, streams
  FROM song_chart_positions
), ap AS (
  SELECT CAST(strftime(date_trunc('week', chart_date), '%Y%m%d') AS INTEGER) AS k, country_code, artist_uri
  FROM artist_chart_positions
), d AS (
  SELECT k, country_code, coalesce(sum(streams), 0) AS s FROM sp GROUP BY k, country_code
), f AS (
  SELECT week_date_key AS k, country_code, coalesce(sum(weekly_streams), 0) AS s
  FROM fact_song_weekly GROUP BY week_date_key, country_code
)
SELECT 'song_rows' AS check_name, 'error' AS severity,
       CAST(abs((SELECT count(*) FROM (SELECT DISTINCT k, country_code, track_uri FROM sp))
                - (SELECT count(*) FROM fact_song_weekly)) AS BIGINT) AS failures
UNION ALL
SELECT 'artist_rows', 'error',
       CAST(abs((SELECT count(*) FROM (SELECT DISTINCT k, country_code, artist_uri FROM ap))
                - (SELECT count(*) FROM fact_artist_weekly)) AS BIGINT)
UNION ALL
SELECT 'song_streams', 'error', count(*)
FROM d FULL JOIN f ON d.k = f.k AND d.country_code IS NOT DISTINCT FROM f.country_code
WHERE coalesce(d.s, 0) <> coalesce(f.s, 0)
UNION ALL
SELECT 'calendar_monday', 'error', CAST(CASE WHEN isodow(DATE '2026-01-05') <> 1 THEN 1 ELSE 0 END AS BIGINT)
"""
