"""Weekly and lifespan facts of the main warehouse.

Weeks are ISO weeks identified by their Monday.  Streams, days, rank sums and
presence points are additive, so any longer period is a sum of weeks; best
rank, averages and growth are not and are rebuilt from the additive parts.

The daily inputs arrive hash-partitioned by (country_code, week_start, song or
artist), so the weekly roll-ups run without a further shuffle.  The
previous-week lookup (a ``lag`` over each song's weeks in a market) and the
in-week ranks regroup the seven times smaller weekly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmart.functions import iso_monday, max_by_present, min_by_present, round_half_away
from chartmart.functions.exprs import sort_key, sort_key_value

BREAKOUT_TOP_N = 20
CHART_SIZE = 200


def day_bit(c: str = "chart_date") -> F.Column:
    """A 7-bit mask with the ISO weekday of a date set (Monday = bit 0).

    OR-ing these masks counts the distinct days of a week with plain
    (hash-aggregatable) bit operations instead of a distinct count."""
    return F.pow(F.lit(2), F.weekday(c)).cast("int")


def songs_weekly_rollup(daily: DataFrame) -> DataFrame:
    """Per week, market and song: streams over days and URIs, best rank,
    distinct days, and the descriptive columns of the best-ranked row that
    has each of them.  ``day_mask`` keeps which weekdays the song charted."""
    return daily.groupBy("week_start", "country_code", "song_id").agg(
        min_by_present("track_name", "chart_rank", "chart_date").alias("track_name"),
        min_by_present("artist_names", "chart_rank", "chart_date").alias("artist_names"),
        min_by_present("label", "chart_rank", "chart_date").alias("label"),
        F.sum("streams").cast("long").alias("weekly_streams"),
        F.min("chart_rank").alias("best_rank"),
        F.bit_or(day_bit()).alias("day_mask"),
    ).withColumn("days_on_chart", F.bit_count("day_mask").cast("long"))


def _completeness(weeks: DataFrame) -> DataFrame:
    w = Window.partitionBy("country_code").orderBy("week_start")
    prev_start = F.lag("week_start").over(w)
    prev_days = F.lag("chart_days_in_week").over(w)
    return weeks.select(
        "country_code",
        "week_start",
        "chart_days_in_week",
        (F.col("chart_days_in_week") == 7).alias("is_complete_week"),
        F.coalesce(
            (prev_start == F.date_sub("week_start", 7)) & (prev_days == 7), F.lit(False)
        ).alias("is_prev_week_complete"),
    )


def country_week_completeness(daily: DataFrame) -> DataFrame:
    """Per market and week: distinct chart days, whether all seven are there,
    and whether the market's previous week (exactly seven days earlier) was
    complete.  The previous-week flag is never NULL.

    Only ``country_code`` and ``chart_date`` are read, so any layer with the
    same market-days (the staged chart has exactly those of the daily layer)
    gives the same answer from a much narrower scan."""
    weeks = daily.groupBy("country_code", iso_monday("chart_date").alias("week_start")).agg(
        F.bit_count(F.bit_or(day_bit())).cast("long").alias("chart_days_in_week")
    )
    return _completeness(weeks)


MART_SONGS_WEEKLY_COLUMNS = [
    "week_start", "country_code", "song_id", "track_name", "artist_names", "label",
    "weekly_streams", "best_rank", "days_on_chart", "is_complete_week", "is_prev_week_complete",
    "prev_week_streams", "prev_week_best_rank", "stream_gain_wow", "stream_growth_pct_wow",
    "was_outside_top_n_prev_week", "streams_rank_in_week",
]


def stream_rank_window() -> Window:
    """Order of songs within a market-week: streams descending, then best
    rank, then song id (NULLs last); ``streams_rank_in_week`` numbers it."""
    return Window.partitionBy("country_code", "week_start").orderBy(
        F.col("weekly_streams").desc_nulls_last(),
        F.col("best_rank").asc_nulls_last(),
        F.col("song_id").asc_nulls_last(),
    )


def growth_pct(current: str, previous: str) -> F.Column:
    """100 * (current - previous) / previous to one decimal; NULL when the
    previous value is NULL or 0."""
    ratio = F.try_divide(
        F.lit(100.0) * (F.col(current) - F.col(previous)).cast("double"),
        F.nullif(F.col(previous), F.lit(0)).cast("double"),
    )
    return round_half_away(ratio, 1)


def mart_songs_weekly(
    daily: DataFrame, breakout_top_n: int = BREAKOUT_TOP_N, market_days: DataFrame | None = None
) -> DataFrame:
    """Weekly song fact: roll-up, completeness, previous week, gain, growth,
    breakout flag and stream rank within the market's week.

    ``market_days`` may supply the (country_code, chart_date) rows for the
    completeness flags from a narrower source than ``daily``."""
    weekly = songs_weekly_rollup(daily)
    source = daily if market_days is None else market_days
    # One row per market-week: bounded by markets x weeks (a few MB even for
    # 300 markets over decades), so it is broadcast to the roll-up.
    completeness = F.broadcast(
        country_week_completeness(source).select(
            F.col("country_code").alias("_market"), F.col("week_start").alias("_week"), "is_complete_week", "is_prev_week_complete"
        )
    )
    # Rows without a country form a market of their own.
    same_week = F.col("country_code").eqNullSafe(F.col("_market")) & F.col("week_start").eqNullSafe(F.col("_week"))
    song_weeks = Window.partitionBy("country_code", "song_id").orderBy("week_start")
    adjacent = F.lag("week_start").over(song_weeks) == F.date_sub("week_start", 7)
    with_prev = weekly.select(
        "*",
        F.when(adjacent, F.lag("weekly_streams").over(song_weeks)).alias("prev_week_streams"),
        F.when(adjacent, F.lag("best_rank").over(song_weeks)).alias("prev_week_best_rank"),
    )
    in_week = stream_rank_window()
    return (
        with_prev.join(completeness, same_week, "inner")
        .withColumn(
            "stream_gain_wow",
            F.col("weekly_streams") - F.coalesce(F.col("prev_week_streams"), F.lit(0)),
        )
        .withColumn("stream_growth_pct_wow", growth_pct("weekly_streams", "prev_week_streams"))
        .withColumn(
            "was_outside_top_n_prev_week",
            F.coalesce(F.col("prev_week_best_rank"), F.lit(999)) > F.lit(breakout_top_n),
        )
        .withColumn("streams_rank_in_week", F.row_number().over(in_week).cast("long"))
        .select(*MART_SONGS_WEEKLY_COLUMNS)
    )


MART_ARTIST_PRESENCE_COLUMNS = [
    "week_start", "country_code", "artist_uri", "artist_name", "chart_days", "best_rank",
    "rank_sum", "avg_rank", "presence_points", "is_complete_week",
    "country_rank_for_artist_in_week",
]


def country_rank() -> F.Column:
    """The place of a market among all markets of an artist in a week, by presence points."""
    ranking = Window.partitionBy("artist_uri", "week_start").orderBy(F.col("presence_points").desc_nulls_last())
    return F.rank().over(ranking).cast("long")


def mart_artist_country_weekly_presence(daily_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Weekly presence of each artist per market, 'global' excluded.

    ``presence_points`` gives 200 points for a day at rank 1 and 1 point at
    rank 200.  The catalogue name wins over the week's latest chart spelling.
    ``daily_artists`` is the cleaned daily artist chart with ``week_start``.
    """
    countries = daily_artists.filter(F.col("country_code") != "global")
    weekly = countries.groupBy("week_start", "country_code", "artist_uri").agg(
        max_by_present("artist_name", "chart_date").alias("chart_artist_name"),
        F.count(F.lit(1)).alias("chart_days"),
        F.min("chart_rank").alias("best_rank"),
        F.sum("chart_rank").cast("long").alias("rank_sum"),
        F.sum(F.lit(CHART_SIZE + 1) - F.col("chart_rank")).cast("long").alias("presence_points"),
        F.bit_or(day_bit()).alias("day_mask"),
    )
    # A window over the market-week's artists (weekly rows, at most the chart size).
    market_week = Window.partitionBy("week_start", "country_code")
    complete = F.bit_count(F.bit_or("day_mask").over(market_week)) == 7
    catalogue = artists.select("artist_uri", F.col("artist_name").alias("catalogue_name"))
    return (
        weekly.withColumn("is_complete_week", complete)
        .join(catalogue, "artist_uri", "left")
        .select(
            "week_start",
            "country_code",
            "artist_uri",
            F.coalesce("catalogue_name", "chart_artist_name").alias("artist_name"),
            "chart_days",
            "best_rank",
            "rank_sum",
            round_half_away(F.col("rank_sum") / F.col("chart_days"), 1).alias("avg_rank"),
            "presence_points",
            "is_complete_week",
            country_rank().alias("country_rank_for_artist_in_week"),
        )
    )


def song_release_dates(daily: DataFrame) -> DataFrame:
    """Per song, the earlier of its linked album's release date and its first
    chart entry over every market, 'global' included; NULLs ignored."""
    return daily.groupBy("song_id").agg(
        F.min("release_date").alias("min_release_date"),
        F.min("entry_date").alias("min_entry_date"),
    ).select(
        "song_id",
        F.least("min_release_date", "min_entry_date").alias("release_date"),
        "min_release_date",
        "min_entry_date",
    )


MART_LIFESPAN_COLUMNS = [
    "song_id", "country_code", "track_name", "artist_names", "release_date",
    "first_chart_date", "last_chart_date", "chart_days", "best_rank",
    "days_release_to_entry", "days_release_to_exit", "is_still_charting",
]


def _present_key(value: str, *order: str) -> F.Column:
    """Sort key (NULLs last) of rows whose ``value`` is present, else NULL;
    its minimum picks the value of the first such row by ``order``."""
    return F.when(F.col(value).isNotNull(), sort_key(*order, value))


def mart_song_chart_lifespan(
    daily: DataFrame, start_date: str = "2025-01-01", market_days: DataFrame | None = None
) -> DataFrame:
    """Chart lifespan per song and market for songs released in the window.

    A run is still going when its last day is that market's latest chart day.

    One pass over the daily layer: rows are first reduced inside the
    (country_code, week_start, song_id) partitioning to one row per song-market-week
    (day masks count distinct days, sort keys carry the best-ranked names),
    then regrouped per song and market.  The song's corrected release date is
    a window over its markets (at most one row per market), and each market's
    latest chart day comes from ``market_days`` (its (country_code,
    chart_date) rows, the staged chart's being the narrowest) when given.
    """
    weeks = daily.groupBy("country_code", "week_start", "song_id").agg(
        F.min(_present_key("track_name", "chart_rank", "chart_date")).alias("_name"),
        F.min(_present_key("artist_names", "chart_rank", "chart_date")).alias("_artists"),
        F.min("chart_date").alias("first_chart_date"),
        F.max("chart_date").alias("last_chart_date"),
        F.bit_or(day_bit()).alias("_mask"),
        F.min("chart_rank").alias("best_rank"),
        F.min("release_date").alias("_release"),
        F.min("entry_date").alias("_entry"),
    )
    runs = weeks.groupBy("song_id", "country_code").agg(
        sort_key_value(F.min("_name"), 2).alias("track_name"),
        sort_key_value(F.min("_artists"), 2).alias("artist_names"),
        F.min("first_chart_date").alias("first_chart_date"),
        F.max("last_chart_date").alias("last_chart_date"),
        F.sum(F.bit_count("_mask")).cast("long").alias("chart_days"),
        F.min("best_rank").alias("best_rank"),
        F.min("_release").alias("_release"),
        F.min("_entry").alias("_entry"),
    )
    song = Window.partitionBy("song_id")
    released = runs.withColumn(
        "release_date", F.least(F.min("_release").over(song), F.min("_entry").over(song))
    ).filter(F.col("release_date") >= F.lit(start_date).cast("date"))
    source = daily if market_days is None else market_days
    # One row per market: bounded by the number of markets, so broadcast.
    latest = source.groupBy(F.col("country_code").alias("_market")).agg(F.max("chart_date").alias("_latest"))
    return released.join(F.broadcast(latest), F.col("country_code").eqNullSafe(F.col("_market")), "inner").select(
        "song_id",
        "country_code",
        "track_name",
        "artist_names",
        "release_date",
        "first_chart_date",
        "last_chart_date",
        "chart_days",
        "best_rank",
        F.datediff("first_chart_date", "release_date").cast("long").alias("days_release_to_entry"),
        (F.datediff("last_chart_date", "release_date") + 1).cast("long").alias("days_release_to_exit"),
        (F.col("last_chart_date") == F.col("_latest")).alias("is_still_charting"),
    )


# Reference SQL (DuckDB) of the facts.  Rounding shifts, rounds and shifts back,
# so that both engines round the same double the same way.
SONGS_WEEKLY_ROLLUP_SQL = """
SELECT week_start, country_code, song_id,
       arg_min(track_name, (chart_rank, chart_date, track_name)) FILTER (WHERE track_name IS NOT NULL) AS track_name,
       arg_min(artist_names, (chart_rank, chart_date, artist_names)) FILTER (WHERE artist_names IS NOT NULL) AS artist_names,
       arg_min(label, (chart_rank, chart_date, label)) FILTER (WHERE label IS NOT NULL) AS label,
       CAST(sum(streams) AS BIGINT) AS weekly_streams,
       min(chart_rank) AS best_rank,
       count(DISTINCT chart_date) AS days_on_chart
FROM daily_song_chart
GROUP BY week_start, country_code, song_id
"""

COUNTRY_WEEK_COMPLETENESS_SQL = """
SELECT country_code, week_start, chart_days_in_week,
       chart_days_in_week = 7 AS is_complete_week,
       coalesce(lag(week_start) OVER w = week_start - 7 AND lag(chart_days_in_week) OVER w = 7,
                false) AS is_prev_week_complete
FROM (SELECT country_code, week_start, count(DISTINCT chart_date) AS chart_days_in_week
      FROM daily_song_chart GROUP BY country_code, week_start)
WINDOW w AS (PARTITION BY country_code ORDER BY week_start)
"""

MART_SONGS_WEEKLY_SQL = """
SELECT r.week_start, r.country_code, r.song_id, r.track_name, r.artist_names, r.label,
       r.weekly_streams, r.best_rank, r.days_on_chart, c.is_complete_week, c.is_prev_week_complete,
       r.prev_week_streams, r.prev_week_best_rank,
       r.weekly_streams - coalesce(r.prev_week_streams, 0) AS stream_gain_wow,
       round(100.0 * (r.weekly_streams - r.prev_week_streams)::DOUBLE
             / nullif(r.prev_week_streams, 0)::DOUBLE * 10) / 10 + 0.0 AS stream_growth_pct_wow,
       coalesce(r.prev_week_best_rank, 999) > 20 AS was_outside_top_n_prev_week,
       row_number() OVER (PARTITION BY r.country_code, r.week_start
                          ORDER BY r.weekly_streams DESC NULLS LAST, r.best_rank ASC NULLS LAST,
                                   r.song_id ASC NULLS LAST) AS streams_rank_in_week
FROM (
  SELECT *,
         CASE WHEN lag(week_start) OVER s = week_start - 7 THEN lag(weekly_streams) OVER s END AS prev_week_streams,
         CASE WHEN lag(week_start) OVER s = week_start - 7 THEN lag(best_rank) OVER s END AS prev_week_best_rank
  FROM songs_weekly_rollup
  WINDOW s AS (PARTITION BY country_code, song_id ORDER BY week_start)
) r
JOIN country_week_completeness c ON c.country_code IS NOT DISTINCT FROM r.country_code AND c.week_start = r.week_start
"""

SONG_RELEASE_DATES_SQL = """
SELECT song_id, least(min(release_date), min(entry_date)) AS release_date,
       min(release_date) AS min_release_date, min(entry_date) AS min_entry_date
FROM daily_song_chart
GROUP BY song_id
"""

MART_SONG_CHART_LIFESPAN_SQL = """
SELECT l.song_id, l.country_code, l.track_name, l.artist_names, r.release_date,
       l.first_chart_date, l.last_chart_date, l.chart_days, l.best_rank,
       CAST(l.first_chart_date - r.release_date AS BIGINT) AS days_release_to_entry,
       CAST(l.last_chart_date - r.release_date + 1 AS BIGINT) AS days_release_to_exit,
       l.last_chart_date = m.latest AS is_still_charting
FROM (
  SELECT song_id, country_code,
         arg_min(track_name, (chart_rank, chart_date, track_name)) FILTER (WHERE track_name IS NOT NULL) AS track_name,
         arg_min(artist_names, (chart_rank, chart_date, artist_names)) FILTER (WHERE artist_names IS NOT NULL) AS artist_names,
         min(chart_date) AS first_chart_date, max(chart_date) AS last_chart_date,
         count(DISTINCT chart_date) AS chart_days, min(chart_rank) AS best_rank
  FROM daily_song_chart GROUP BY song_id, country_code
) l
JOIN song_release_dates r ON r.song_id = l.song_id AND r.release_date >= DATE '2025-01-01'
JOIN (SELECT country_code, max(chart_date) AS latest FROM daily_song_chart GROUP BY country_code) m
  ON m.country_code IS NOT DISTINCT FROM l.country_code
"""

MART_ARTIST_PRESENCE_SQL = """
WITH weekly AS (
  SELECT CAST(date_trunc('week', chart_date) AS DATE) AS week_start, country_code, artist_uri,
         arg_max(artist_name, (chart_date, artist_name)) FILTER (WHERE artist_name IS NOT NULL) AS chart_artist_name,
         count(*) AS chart_days, min(chart_rank) AS best_rank,
         CAST(sum(chart_rank) AS BIGINT) AS rank_sum,
         CAST(sum(201 - chart_rank) AS BIGINT) AS presence_points
  FROM daily_artist_chart WHERE country_code <> 'global'
  GROUP BY ALL
), country_weeks AS (
  SELECT CAST(date_trunc('week', chart_date) AS DATE) AS week_start, country_code,
         count(DISTINCT chart_date) = 7 AS is_complete_week
  FROM daily_artist_chart WHERE country_code <> 'global'
  GROUP BY ALL
)
SELECT w.week_start, w.country_code, w.artist_uri,
       coalesce(a.artist_name, w.chart_artist_name) AS artist_name,
       w.chart_days, w.best_rank, w.rank_sum,
       round(w.rank_sum::DOUBLE / w.chart_days * 10) / 10 + 0.0 AS avg_rank,
       w.presence_points, cw.is_complete_week,
       rank() OVER (PARTITION BY w.artist_uri, w.week_start
                    ORDER BY w.presence_points DESC NULLS LAST) AS country_rank_for_artist_in_week
FROM weekly w
JOIN country_weeks cw USING (week_start, country_code)
LEFT JOIN staged_artists a ON a.artist_uri = w.artist_uri
"""
