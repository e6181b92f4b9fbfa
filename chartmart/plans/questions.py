"""Business questions over the gold tables of the main warehouse.

Each question is a DataFrame function over facts and dimensions.  "Latest
week" lookups are one-row aggregates joined back (broadcast, one row) rather
than whole-table ``max() over ()`` windows, which would pull every row into a
single partition.  Country names come from the fixed-size country dimension,
which is broadcast; song and artist dimensions grow with the catalogue and are
left to Spark's size-based (and adaptive) join choice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmart.functions import lower_text, most_common, round_half_away, round_ratio
from chartmart.operators import facts
from chartmart.functions.exprs import sort_key, sort_key_value


def select_by_name(dim: DataFrame, name: str | DataFrame) -> DataFrame:
    """Dimension rows whose ``artist_name`` equals ``name`` exactly, or any of
    the names in a one-column DataFrame ``name``."""
    if isinstance(name, DataFrame):
        return dim.join(name.select("artist_name"), "artist_name", "left_semi")
    return dim.filter(F.col("artist_name") == F.lit(name))


def strongest_artist(points: DataFrame, dim: DataFrame, measure: str) -> DataFrame:
    """One row: the name of the artist URI with the largest total
    ``measure`` (ties: smallest URI); the default subject of artist questions."""
    return (
        points.groupBy("artist_uri")
        .agg(F.sum(measure).alias("_total"))
        .join(dim.filter(F.col("artist_name").isNotNull()), "artist_uri", "inner")
        .orderBy(F.col("_total").desc(), "artist_uri")
        .limit(1)
        .select("artist_name")
    )


def _without_names(weekly: DataFrame) -> DataFrame:
    """Weekly rows without their own descriptive columns; questions take
    names from the song dimension."""
    return weekly.drop("track_name", "artist_names")


def _latest_complete_week(weekly: DataFrame) -> DataFrame:
    """Latest complete week per market, from the weekly fact or from the
    (much narrower) market-week completeness table, which holds the same
    market-weeks and flags."""
    return (
        weekly.filter(F.col("is_complete_week"))
        .groupBy("country_code")
        .agg(F.max("week_start").alias("week_start"))
    )


def top_of_weeks(weekly: DataFrame, weeks: DataFrame, top: int) -> DataFrame:
    """The first ``top`` songs by weekly streams in each of the given
    market-weeks, numbered like the weekly fact's ``streams_rank_in_week``.

    The rank is taken after the week filter, so only the chosen market-weeks
    are sorted (the rank within a market-week depends on that week alone), and
    the weekly fact's own rank column, when present, is not needed."""
    return (
        weekly.drop("streams_rank_in_week")
        .join(F.broadcast(weeks.select("country_code", "week_start")), ["country_code", "week_start"], "inner")
        .withColumn("streams_rank_in_week", F.row_number().over(facts.stream_rank_window()).cast("long"))
        .filter(F.col("streams_rank_in_week") <= top)
    )


def hottest_songs(
    weekly: DataFrame,
    songs_dim: DataFrame,
    country: str = "ee",
    top: int = 5,
    completeness: DataFrame | None = None,
) -> DataFrame:
    """Top songs by weekly streams in a market's latest complete week; names
    come from the song dimension.  ``completeness`` (market-week flags) lets
    the latest week be found without a second pass over the weekly fact."""
    market = _without_names(weekly).filter(F.col("country_code") == F.lit(country))
    weeks = market if completeness is None else completeness.filter(F.col("country_code") == F.lit(country))
    latest = _latest_complete_week(weeks)
    return (
        top_of_weeks(market, latest, top)
        .join(songs_dim.select("song_id", "track_name", "artist_names"), "song_id", "inner")
        .select(
            "week_start",
            "streams_rank_in_week",
            "track_name",
            "artist_names",
            "weekly_streams",
            "best_rank",
            "stream_growth_pct_wow",
        )
        .orderBy("streams_rank_in_week")
    )


def hottest_songs_every_country(
    weekly: DataFrame, songs_dim: DataFrame, top: int = 5, completeness: DataFrame | None = None
) -> DataFrame:
    """``hottest_songs`` for every market at once, each in its own latest
    complete week ('global' included)."""
    latest = _latest_complete_week(weekly if completeness is None else completeness)
    return (
        top_of_weeks(_without_names(weekly), latest, top)
        .join(songs_dim.select("song_id", "track_name", "artist_names"), "song_id", "inner")
        .select(
            "country_code",
            "week_start",
            "streams_rank_in_week",
            "song_id",
            "track_name",
            "artist_names",
            "weekly_streams",
            "best_rank",
            "stream_growth_pct_wow",
        )
    )


def _country_strength(presence: DataFrame, keys: list[str], top: int) -> DataFrame:
    summed = presence.groupBy(*keys).agg(
        F.sum("chart_days").cast("long").alias("chart_days"),
        F.min("best_rank").alias("best_rank"),
        round_half_away(F.sum("rank_sum") / F.sum("chart_days"), 1).alias("avg_rank"),
        F.sum("presence_points").cast("long").alias("presence_points"),
    )
    w = Window.partitionBy("artist_uri").orderBy(F.col("presence_points").desc_nulls_last())
    return summed.withColumn("country_rank_for_artist", F.rank().over(w).cast("long")).filter(
        F.col("country_rank_for_artist") <= top
    )


def artist_strongest_countries(
    presence: DataFrame,
    artists_dim: DataFrame,
    countries_dim: DataFrame,
    artist_name: str | DataFrame,
    top: int = 5,
) -> DataFrame:
    """For every artist URI carrying ``artist_name`` (exact match), its
    strongest countries by summed presence points; ties are all kept.
    ``artist_name`` may also be a one-column DataFrame of names."""
    uris = select_by_name(artists_dim, artist_name).select("artist_uri", "artist_name")
    rows = presence.drop("artist_name").join(uris, "artist_uri", "inner").join(
        F.broadcast(countries_dim.select("country_code", "country_name")), "country_code", "inner"
    )
    ranked = _country_strength(rows, ["artist_uri", "artist_name", "country_name"], top)
    return ranked.select(
        "artist_name",
        "artist_uri",
        "country_name",
        "chart_days",
        "best_rank",
        "avg_rank",
        "presence_points",
        "country_rank_for_artist",
    ).orderBy("artist_uri", "country_rank_for_artist", "country_name")


def artist_top_countries_all(presence: DataFrame, artists_dim: DataFrame, top: int = 5) -> DataFrame:
    """Every artist URI's strongest countries by summed presence points, ties
    kept, keyed by country code."""
    ranked = _country_strength(presence, ["artist_uri", "country_code"], top)
    return ranked.join(artists_dim.select("artist_uri", "artist_name"), "artist_uri", "left").select(
        "artist_uri",
        "artist_name",
        "country_code",
        "chart_days",
        "best_rank",
        "avg_rank",
        "presence_points",
        "country_rank_for_artist",
    )


def consistent_hit_labels(
    weekly: DataFrame, hit_rank: int = 10, top: int = 10, weeks: DataFrame | None = None
) -> DataFrame:
    """Labels whose songs most consistently reach a first Top-10 week.

    A song's hit is its first labelled week with best rank within
    ``hit_rank`` on any chart, dated by the month of that week's Monday.  The
    share is taken over all months covered by the weekly fact; ``weeks`` (any
    frame with the fact's ``week_start`` values, such as the market-week
    completeness table) counts them without a second pass over the fact.
    """
    first_hit = (
        weekly.filter((F.col("best_rank") <= hit_rank) & F.col("label").isNotNull())
        .groupBy("song_id")
        .agg(F.min(sort_key("week_start", "best_rank", "country_code", "label")).alias("hit"))
        .select(
            lower_text(sort_key_value(F.col("hit"), 3)).alias("label_key"),
            sort_key_value(F.col("hit"), 3).alias("label"),
            F.trunc(sort_key_value(F.col("hit"), 0), "month").alias("hit_month"),
        )
    )
    months = (weekly if weeks is None else weeks).agg(
        F.count_distinct(F.trunc("week_start", "month")).alias("months_in_period")
    )
    per_label = first_hit.groupBy("label_key").agg(
        most_common("label").alias("label_name"),
        F.count(F.lit(1)).alias("hit_songs"),
        F.count_distinct("hit_month").alias("months_with_new_hit"),
    )
    return (
        per_label.crossJoin(F.broadcast(months))
        .withColumn(
            "pct_months_with_new_hit",
            round_half_away(
                F.lit(100.0) * F.col("months_with_new_hit") / F.col("months_in_period"), 1
            ),
        )
        .orderBy(
            F.col("months_with_new_hit").desc(), F.col("hit_songs").desc(), F.col("label_key")
        )
        .limit(top)
        .select(
            "label_name",
            "hit_songs",
            "months_with_new_hit",
            "months_in_period",
            "pct_months_with_new_hit",
        )
    )


def _breakout_candidates(weekly: DataFrame) -> DataFrame:
    return weekly.filter(
        (F.col("country_code") != "global")
        & F.col("is_complete_week")
        & F.col("is_prev_week_complete")
        & F.col("was_outside_top_n_prev_week")
    )


def breakout_songs(
    weekly: DataFrame, songs_dim: DataFrame, countries_dim: DataFrame, top: int = 10
) -> DataFrame:
    """Largest absolute weekly stream gains among songs outside the Top 20 the
    week before, both weeks complete, countries only, in the latest such week
    taken once over all countries."""
    rows = (
        _breakout_candidates(_without_names(weekly))
        .join(songs_dim.select("song_id", "track_name", "artist_names"), "song_id", "inner")
        .join(F.broadcast(countries_dim.select("country_code", "country_name")), "country_code", "inner")
    )
    latest = rows.agg(F.max("week_start").alias("week_start"))
    return (
        rows.join(F.broadcast(latest), "week_start", "inner")
        .orderBy(F.col("stream_gain_wow").desc_nulls_last(), "country_code", "song_id")
        .limit(top)
        .select(
            "week_start",
            "country_name",
            "track_name",
            "artist_names",
            "prev_week_best_rank",
            "best_rank",
            "prev_week_streams",
            "weekly_streams",
            "stream_gain_wow",
        )
    )


def breakouts_every_country(weekly: DataFrame, top: int = 10) -> DataFrame:
    """Per country, the biggest stream gains of songs outside the Top 20 last
    week, in that country's own latest week with both weeks complete."""
    rows = _breakout_candidates(weekly)
    latest = rows.groupBy("country_code").agg(F.max("week_start").alias("week_start"))
    w = Window.partitionBy("country_code").orderBy(
        F.col("stream_gain_wow").desc_nulls_last(), F.col("song_id").asc_nulls_last()
    )
    return (
        rows.join(latest, ["country_code", "week_start"], "inner")
        .withColumn("breakout_rank", F.row_number().over(w))
        .filter(F.col("breakout_rank") <= top)
        .select(
            "country_code",
            "week_start",
            "breakout_rank",
            "song_id",
            "prev_week_best_rank",
            "best_rank",
            "prev_week_streams",
            "weekly_streams",
            "stream_gain_wow",
        )
    )


def chart_lifespan_by_country(lifespan: DataFrame, countries_dim: DataFrame) -> DataFrame:
    """Per country, finished chart runs: song count, exact medians of chart
    days, days to exit and days to entry, and mean chart days."""
    finished = lifespan.filter(~F.col("is_still_charting")).join(
        F.broadcast(countries_dim.select("country_code", "country_name")), "country_code", "inner"
    )
    return finished.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("songs"),
        F.median("chart_days").cast("double").alias("median_chart_days"),
        F.median("days_release_to_exit").cast("double").alias("median_days_release_to_exit"),
        F.median("days_release_to_entry").cast("double").alias("median_days_release_to_entry"),
        round_half_away(F.avg("chart_days"), 1).alias("avg_chart_days"),
    )


def answer_business_questions(gold: dict[str, DataFrame], artist_name: str | None = None) -> DataFrame:
    """The answers to the five business questions from the stored ``gold`` tables, as one
    table of ``question``, ``position``, ``name``, ``country_name`` and ``value``.

    q1: where is an artist strongest (by default the one with the most presence points)?
    q2: which songs are hottest in Estonia?  q3: which labels keep producing hits?  q4: which
    songs are breaking out?  q5: how long do songs stay on the charts of each country?"""
    weekly, presence = gold["mart_songs_weekly"], gold["mart_artist_country_weekly_presence"]
    songs, artists, countries = gold["dim_song"], gold["dim_artist"], gold["dim_country"]
    subject = artist_name or strongest_artist(presence, artists, "presence_points")
    none = F.lit(None).cast("string")

    def answer(question: str, rows: DataFrame, order: list, name, country, value: str) -> DataFrame:
        # An answer is a few rows, or one for each country, so one task can number it.
        return rows.select(
            F.lit(question).alias("question"),
            F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
            F.col(name).alias("name") if isinstance(name, str) else name.alias("name"),
            F.col(country).alias("country_name") if isinstance(country, str) else country.alias("country_name"),
            F.col(value).cast("double").alias("value"),
        )

    # Breakouts come sorted by keys that aren't in the answer; its order is taken as it is.
    breakouts = breakout_songs(weekly, songs, countries).withColumn("_place", F.monotonically_increasing_id())
    labels = consistent_hit_labels(weekly)
    answers = [
        answer(
            "q1", artist_strongest_countries(presence, artists, countries, subject),
            ["artist_uri", "country_rank_for_artist", "country_name"], "artist_name", "country_name", "presence_points",
        ),
        answer("q2", hottest_songs(weekly, songs), ["streams_rank_in_week"], "track_name", none, "weekly_streams"),
        answer(
            "q3", labels, [F.desc("months_with_new_hit"), F.desc("hit_songs"), lower_text("label_name")],
            "label_name", none, "months_with_new_hit",
        ),
        answer("q4", breakouts, ["_place"], "track_name", "country_name", "stream_gain_wow"),
        answer(
            "q5", chart_lifespan_by_country(gold["mart_song_chart_lifespan"], countries),
            [F.desc("median_chart_days"), "country_name"], none, "country_name", "median_chart_days",
        ),
    ]
    return reduce(DataFrame.unionByName, answers)


def approx_lifespan_by_country(
    lifespan: DataFrame, countries_dim: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """``chart_lifespan_by_country`` with approximate medians (a quantile
    sketch of bounded size per group), for very long histories."""
    finished = lifespan.filter(~F.col("is_still_charting")).join(
        F.broadcast(countries_dim.select("country_code", "country_name")), "country_code", "inner"
    )

    def approx(c: str):
        return F.percentile_approx(c, 0.5, accuracy).cast("double")

    return finished.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("songs"),
        approx("chart_days").alias("median_chart_days"),
        approx("days_release_to_exit").alias("median_days_release_to_exit"),
        approx("days_release_to_entry").alias("median_days_release_to_entry"),
        round_half_away(F.avg("chart_days"), 1).alias("avg_chart_days"),
    )


# Reference SQL (DuckDB) of the questions, over the gold models by name.
HOTTEST_SONGS_SQL = """
SELECT w.week_start, w.streams_rank_in_week, s.track_name, s.artist_names,
       w.weekly_streams, w.best_rank, w.stream_growth_pct_wow
FROM mart_songs_weekly w
JOIN dim_song s USING (song_id)
WHERE w.country_code = 'ee'
  AND w.week_start = (SELECT max(week_start) FROM mart_songs_weekly
                      WHERE country_code = 'ee' AND is_complete_week)
  AND w.streams_rank_in_week <= 5
"""

HOTTEST_SONGS_EVERY_COUNTRY_SQL = """
SELECT w.country_code, w.week_start, w.streams_rank_in_week, w.song_id, s.track_name, s.artist_names,
       w.weekly_streams, w.best_rank, w.stream_growth_pct_wow
FROM mart_songs_weekly w
JOIN (SELECT country_code, max(week_start) AS week_start FROM mart_songs_weekly
      WHERE is_complete_week GROUP BY country_code) l USING (country_code, week_start)
JOIN dim_song s USING (song_id)
WHERE w.streams_rank_in_week <= 5
"""

CONSISTENT_HIT_LABELS_SQL = """
WITH hits AS (
  SELECT song_id, label, week_start
  FROM mart_songs_weekly
  WHERE best_rank <= 10 AND label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY week_start, best_rank, country_code) = 1
), keyed AS (
  SELECT lower(replace(label, 'İ', 'i')) AS label_key, label,
         CAST(date_trunc('month', week_start) AS DATE) AS hit_month
  FROM hits
), spelling AS (
  SELECT label_key, label AS label_name FROM keyed GROUP BY label_key, label
  QUALIFY row_number() OVER (PARTITION BY label_key ORDER BY count(*) DESC, label) = 1
), months AS (
  SELECT count(DISTINCT date_trunc('month', week_start)) AS months_in_period FROM mart_songs_weekly
)
SELECT sp.label_name, count(*) AS hit_songs, count(DISTINCT k.hit_month) AS months_with_new_hit,
       m.months_in_period,
       round(100.0 * count(DISTINCT k.hit_month) / m.months_in_period * 10) / 10 AS pct_months_with_new_hit
FROM keyed k JOIN spelling sp USING (label_key) CROSS JOIN months m
GROUP BY k.label_key, sp.label_name, m.months_in_period
ORDER BY months_with_new_hit DESC, hit_songs DESC, k.label_key
LIMIT 10
"""

BREAKOUT_SONGS_SQL = """
WITH rows AS (
  SELECT w.*, s.track_name AS dim_track_name, s.artist_names AS dim_artist_names, c.country_name
  FROM mart_songs_weekly w
  JOIN dim_song s USING (song_id)
  JOIN dim_country c USING (country_code)
  WHERE w.country_code <> 'global' AND w.is_complete_week AND w.is_prev_week_complete
    AND w.was_outside_top_n_prev_week
)
SELECT week_start, country_name, dim_track_name AS track_name, dim_artist_names AS artist_names,
       prev_week_best_rank, best_rank, prev_week_streams, weekly_streams, stream_gain_wow
FROM rows
WHERE week_start = (SELECT max(week_start) FROM rows)
ORDER BY stream_gain_wow DESC NULLS LAST, country_code, song_id
LIMIT 10
"""

BREAKOUTS_EVERY_COUNTRY_SQL = """
WITH rows AS (
  SELECT * FROM mart_songs_weekly
  WHERE country_code <> 'global' AND is_complete_week AND is_prev_week_complete
    AND was_outside_top_n_prev_week
)
SELECT country_code, week_start, breakout_rank, song_id, prev_week_best_rank, best_rank,
       prev_week_streams, weekly_streams, stream_gain_wow
FROM (
  SELECT r.*, CAST(row_number() OVER (PARTITION BY r.country_code
                                      ORDER BY r.stream_gain_wow DESC NULLS LAST, r.song_id) AS INTEGER) AS breakout_rank
  FROM rows r
  JOIN (SELECT country_code, max(week_start) AS week_start FROM rows GROUP BY country_code) l
    USING (country_code, week_start)
)
WHERE breakout_rank <= 10
"""

CHART_LIFESPAN_BY_COUNTRY_SQL = """
SELECT c.country_name, count(*) AS songs,
       CAST(median(l.chart_days) AS DOUBLE) AS median_chart_days,
       CAST(median(l.days_release_to_exit) AS DOUBLE) AS median_days_release_to_exit,
       CAST(median(l.days_release_to_entry) AS DOUBLE) AS median_days_release_to_entry,
       round(avg(l.chart_days) * 10) / 10 AS avg_chart_days
FROM mart_song_chart_lifespan l
JOIN dim_country c USING (country_code)
WHERE NOT l.is_still_charting
GROUP BY c.country_name
"""

ARTIST_TOP_COUNTRIES_ALL_SQL = """
SELECT p.artist_uri, a.artist_name, p.country_code, p.chart_days, p.best_rank, p.avg_rank,
       p.presence_points, p.country_rank_for_artist
FROM (
  SELECT artist_uri, country_code, CAST(sum(chart_days) AS BIGINT) AS chart_days,
         min(best_rank) AS best_rank,
         round(sum(rank_sum)::DOUBLE / sum(chart_days) * 10) / 10 AS avg_rank,
         CAST(sum(presence_points) AS BIGINT) AS presence_points,
         rank() OVER (PARTITION BY artist_uri ORDER BY sum(presence_points) DESC) AS country_rank_for_artist
  FROM mart_artist_country_weekly_presence
  GROUP BY artist_uri, country_code
) p
LEFT JOIN dim_artist a USING (artist_uri)
WHERE p.country_rank_for_artist <= 5
"""

ARTIST_STRONGEST_COUNTRIES_SQL = """
WITH nm AS (
  SELECT a.artist_name
  FROM (SELECT artist_uri, sum(presence_points) AS t FROM mart_artist_country_weekly_presence
        GROUP BY artist_uri) p
  JOIN dim_artist a ON a.artist_uri = p.artist_uri
  WHERE a.artist_name IS NOT NULL
  ORDER BY p.t DESC, p.artist_uri LIMIT 1
)
SELECT a.artist_name, p.artist_uri, c.country_name, CAST(sum(p.chart_days) AS BIGINT) AS chart_days,
       min(p.best_rank) AS best_rank,
       round(sum(p.rank_sum)::DOUBLE / sum(p.chart_days) * 10) / 10 AS avg_rank,
       CAST(sum(p.presence_points) AS BIGINT) AS presence_points,
       rank() OVER (PARTITION BY p.artist_uri ORDER BY sum(p.presence_points) DESC) AS country_rank_for_artist
FROM mart_artist_country_weekly_presence p
JOIN dim_artist a ON a.artist_uri = p.artist_uri
JOIN dim_country c ON c.country_code = p.country_code
WHERE a.artist_name IN (SELECT artist_name FROM nm)
GROUP BY a.artist_name, p.artist_uri, c.country_name
QUALIFY country_rank_for_artist <= 5
"""


def weekly_label_share(weekly: DataFrame) -> DataFrame:
    """Each label's share of a market's weekly streams.

    Per (week_start, country_code, label_key): the label's streams, songs and
    percentage of all streams charted in that market-week (songs without a
    label count in the total only).  ``label_name`` is the label's commonest
    spelling that week.  The weekly fact is already partitioned by market and
    week, so the grouping and the market total run without a shuffle.
    """
    market_week = Window.partitionBy("week_start", "country_code")
    labelled = weekly.select(
        "week_start",
        "country_code",
        "label",
        "weekly_streams",
        F.sum("weekly_streams").over(market_week).alias("_market_streams"),
    ).filter(F.col("label").isNotNull())
    return labelled.groupBy("week_start", "country_code", lower_text("label").alias("label_key")).agg(
        most_common("label").alias("label_name"),
        F.count(F.lit(1)).alias("songs"),
        F.sum("weekly_streams").cast("long").alias("label_streams"),
        F.max("_market_streams").cast("long").alias("market_streams"),
    ).withColumn(
        "share_pct",
        round_ratio(F.col("label_streams") * 100, F.col("market_streams"), 2),
    )


WEEKLY_LABEL_SHARE_SQL = """
WITH w AS (
  SELECT week_start, country_code, label, weekly_streams,
         sum(weekly_streams) OVER (PARTITION BY week_start, country_code) AS market_streams
  FROM mart_songs_weekly
), l AS (
  SELECT week_start, country_code, lower(replace(label, 'İ', 'i')) AS label_key, label, weekly_streams, market_streams
  FROM w WHERE label IS NOT NULL
), spelling AS (
  SELECT week_start, country_code, label_key, label AS label_name FROM l
  GROUP BY week_start, country_code, label_key, label
  QUALIFY row_number() OVER (PARTITION BY week_start, country_code, label_key ORDER BY count(*) DESC, label) = 1
)
SELECT l.week_start, l.country_code, l.label_key, s.label_name, count(*) AS songs,
       CAST(sum(l.weekly_streams) AS BIGINT) AS label_streams, CAST(max(l.market_streams) AS BIGINT) AS market_streams,
       round(sum(l.weekly_streams) * 100 * 100.0::DOUBLE / max(l.market_streams)) / 100 AS share_pct
FROM l JOIN spelling s USING (week_start, country_code, label_key)
GROUP BY l.week_start, l.country_code, l.label_key, s.label_name
"""


def artist_breakouts(presence: DataFrame, artists_dim: DataFrame, top: int = 10) -> DataFrame:
    """Per market, the artists whose presence points rose most over the week
    before, in the market's latest complete week.

    The previous week counts only when it is exactly seven days earlier (else
    0 points).  The lag runs over each artist's weeks in a market (one row per
    week), and the ranking over one market-week's artists (at most the chart
    size).  Only the best ``top`` rows of each week reach the search for the
    market's latest week.
    """
    artist_weeks = Window.partitionBy("artist_uri", "country_code").orderBy("week_start")
    adjacent = F.lag("week_start").over(artist_weeks) == F.date_sub("week_start", 7)
    gains = presence.select(
        "week_start",
        "country_code",
        "artist_uri",
        "presence_points",
        F.when(adjacent, F.lag("presence_points").over(artist_weeks)).alias("prev_week_points"),
        "is_complete_week",
    )
    latest = F.max("week_start").over(Window.partitionBy("country_code"))
    ranking = Window.partitionBy("country_code", "week_start").orderBy(
        F.col("points_gain").desc_nulls_last(), F.col("artist_uri").asc_nulls_last()
    )
    return (
        gains.filter("is_complete_week")
        .withColumn("points_gain", F.col("presence_points") - F.coalesce("prev_week_points", F.lit(0)))
        .withColumn("breakout_rank", F.row_number().over(ranking))
        .filter(F.col("breakout_rank") <= top)
        .withColumn("_latest", latest)
        .filter(F.col("week_start") == F.col("_latest"))
        .join(artists_dim.select("artist_uri", "artist_name"), "artist_uri", "left")
        .select(
            "country_code",
            "week_start",
            "breakout_rank",
            "artist_uri",
            "artist_name",
            "prev_week_points",
            "presence_points",
            "points_gain",
        )
    )


ARTIST_BREAKOUTS_SQL = """
WITH g AS (
  SELECT week_start, country_code, artist_uri, presence_points, is_complete_week,
         CASE WHEN lag(week_start) OVER w = week_start - 7 THEN lag(presence_points) OVER w END AS prev_week_points
  FROM mart_artist_country_weekly_presence
  WINDOW w AS (PARTITION BY artist_uri, country_code ORDER BY week_start)
), latest AS (
  SELECT country_code, max(week_start) AS week_start FROM g WHERE is_complete_week GROUP BY country_code
), ranked AS (
  SELECT g.*, presence_points - coalesce(prev_week_points, 0) AS points_gain,
         CAST(row_number() OVER (PARTITION BY g.country_code
                                 ORDER BY presence_points - coalesce(prev_week_points, 0) DESC NULLS LAST,
                                          g.artist_uri) AS INTEGER) AS breakout_rank
  FROM g JOIN latest USING (country_code, week_start)
)
SELECT r.country_code, r.week_start, r.breakout_rank, r.artist_uri, a.artist_name, r.prev_week_points,
       r.presence_points, r.points_gain
FROM ranked r LEFT JOIN dim_artist a ON a.artist_uri = r.artist_uri
WHERE r.breakout_rank <= 10
"""
