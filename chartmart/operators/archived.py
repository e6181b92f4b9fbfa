"""The archived star schema: daily positions, keyed calendar, dimensions and
weekly song and artist facts with scored metrics.

This schema answers a different set of questions from the main warehouse and
deliberately differs from it: same-day positions of one URI are both kept
(their streams are summed), artist side histories are not removed, a missing
label is the member '(unknown)', growth is a ratio and weeks carry an integer
``yyyymmdd`` key.  Every "today" is an explicit ``as_of`` argument.

Weekly facts are built in two steps: positions collapse to one row per day
(summing both positions' streams, keeping the best rank), then days roll up to
weeks.  That replaces several distinct counts per week with plain counts, and
both steps run inside one (country_code, week_start, song or artist)
partitioning, whose groups stay small however large a market is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmart.functions.exprs import sort_key, sort_key_value
from chartmart.functions import (
    iso_monday,
    lower_text,
    max_by_present,
    most_common,
    trim_text,
    yyyymmdd,
)

UNKNOWN = "(unknown)"
REFERENCE_WINDOW_START = "2026-01-05"
CHART_SIZE = 200


def canonical_song_rows(staged_chart: DataFrame, uri_map: DataFrame) -> DataFrame:
    """Staged song-chart rows under the canonical URI, all positions kept.

    A URI listed more than once belongs to the smallest song id, so no row multiplies."""
    one_song = uri_map.groupBy("track_uri").agg(F.min("song_id").alias("_canonical"))
    return (
        staged_chart.join(one_song, "track_uri", "left")
        .withColumn("track_uri", F.coalesce("_canonical", "track_uri"))
        .drop("_canonical")
        .withColumn("label_name_norm", F.coalesce(lower_text("label"), F.lit(UNKNOWN)))
    )


SONG_POSITION_COLUMNS = [
    "chart_date", "country_code", "track_uri", "label_name_norm", "rank", "streams",
    "is_top10", "is_top20",
]


def song_chart_positions(canonical_rows: DataFrame) -> DataFrame:
    """Daily song positions, rank kept in the grain, with Top-10/20 flags."""
    return canonical_rows.select(
        "chart_date",
        "country_code",
        "track_uri",
        "label_name_norm",
        F.col("chart_rank").alias("rank"),
        "streams",
        (F.col("chart_rank") <= 10).alias("is_top10"),
        (F.col("chart_rank") <= 20).alias("is_top20"),
    )


def artist_chart_positions(staged_chart: DataFrame) -> DataFrame:
    """Daily artist positions, rank kept in the grain, nothing removed."""
    return staged_chart.select(
        "chart_date",
        "country_code",
        "artist_uri",
        F.col("chart_rank").alias("rank"),
        (F.col("chart_rank") <= 20).alias("is_top20"),
    )


def dim_song_earliest_release(songs: DataFrame, canonical_rows: DataFrame, as_of: str) -> DataFrame:
    """Canonical songs with their first listed artist and the earliest
    plausible release date over the catalogue and every chart row.

    Dates before 1900-01-01 or more than a year after ``as_of`` are treated
    as unknown.  Charted songs missing from the catalogue are unknown members.
    """
    chart_release = canonical_rows.groupBy("track_uri").agg(
        F.min("release_date").alias("_chart_release")
    )
    catalogue = songs.select(
        "track_uri",
        "track_name",
        F.substring_index("artist_names", "|", 1).alias("primary_artist_name"),
        F.col("release_date").alias("_catalogue_release"),
        F.lit(True).alias("_listed"),
    )
    # One full outer join gives catalogue songs (charted or not) and charted
    # songs missing from the catalogue; a chart row without a URI is no song.
    members = catalogue.join(chart_release, "track_uri", "full").filter(
        F.col("_listed").isNotNull() | F.col("track_uri").isNotNull()
    )
    earliest = F.least("_catalogue_release", "_chart_release")
    plausible = (earliest >= F.lit("1900-01-01").cast("date")) & (
        earliest <= F.add_months(F.lit(as_of).cast("date"), 12)
    )
    return members.select(
        "track_uri",
        "track_name",
        "primary_artist_name",
        F.when(plausible, earliest).alias("release_date"),
        F.col("_listed").isNull().alias("is_unknown_song"),
    )


def dim_artist_charted(artists: DataFrame, staged_chart: DataFrame) -> DataFrame:
    """Artists that charted in the window: catalogue name, else the latest
    chart spelling (ties: greater name)."""
    charted = staged_chart.groupBy("artist_uri").agg(
        max_by_present("artist_name", "chart_date").alias("_chart_name")
    )
    return charted.join(
        artists.select("artist_uri", F.col("artist_name").alias("_catalogue_name")),
        "artist_uri",
        "left",
    ).select("artist_uri", F.coalesce("_catalogue_name", "_chart_name").alias("artist_name"))


def dim_label_groups(canonical_rows: DataFrame) -> DataFrame:
    """Labels seen on chart rows with their commonest spelling and a parent
    group (text before the first '/'), plus the '(unknown)' member.  A group's
    display name is its commonest spelling, so case never splits a group."""
    rows = canonical_rows.select(
        "label_name_norm",
        F.col("label"),
        trim_text(F.substring_index("label_name_norm", "/", 1)).alias("label_group_norm"),
        trim_text(F.substring_index("label", "/", 1)).alias("_group_spelling"),
    )
    labels = rows.groupBy("label_name_norm", "label_group_norm").agg(
        F.coalesce(most_common("label"), F.lit(UNKNOWN)).alias("label_name")
    )
    groups = rows.groupBy("label_group_norm").agg(
        F.coalesce(most_common("_group_spelling"), F.lit(UNKNOWN)).alias("label_group")
    )
    return labels.join(groups, "label_group_norm", "inner").select(
        "label_name_norm", "label_name", "label_group_norm", "label_group"
    )


def dim_date_keyed(window_start: str, as_of: str, spark) -> DataFrame:
    """Calendar from the window start to the Sunday one year after ``as_of``,
    with integer ``date_key`` and ``week_date_key``."""
    bounds = spark.range(1).select(
        F.lit(window_start).cast("date").alias("lo"),
        F.date_add(iso_monday(F.add_months(F.lit(as_of).cast("date"), 12)), 6).alias("hi"),
    )
    d = F.col("full_date")
    return bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    ).select(
        yyyymmdd(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.weekofyear(d).alias("iso_week"),
        iso_monday(d).alias("week_start_date"),
        F.date_add(iso_monday(d), 6).alias("week_end_date"),
        yyyymmdd(iso_monday(d)).alias("week_date_key"),
    )


FACT_SONG_COLUMNS = [
    "week_date_key", "country_code", "track_uri", "label_name_norm", "weekly_streams",
    "days_with_streams", "prev_week_streams", "stream_gain_wow", "days_on_chart", "days_top10",
    "best_rank", "charted_prev_week", "prev_week_best_rank", "stream_growth_wow", "heat_score",
    "chart_week_no", "weeks_since_release",
]


def fact_song_weekly(positions: DataFrame, song_dim: DataFrame) -> DataFrame:
    """Weekly song fact per ISO week, market and canonical song.

    Streams of both same-day positions are summed (0, never NULL, when no day
    carried a count).  Growth is a ratio; ``heat_score`` weighs streams by
    growth clamped to [-0.5, 1.0], a new entry counting as no growth.
    ``chart_week_no`` counts charted weeks; ``weeks_since_release`` counts
    whole ISO weeks from the release week and can be negative.
    """
    labelled = F.when(F.col("label_name_norm") != UNKNOWN, sort_key("rank", "label_name_norm"))
    days = (
        positions.withColumn("week_start", iso_monday("chart_date"))
        .repartition("country_code", "week_start", "track_uri")
        .groupBy("week_start", "country_code", "track_uri", "chart_date")
        .agg(
            F.sum("streams").alias("day_streams"),
            F.min("rank").alias("day_rank"),
            F.min(labelled).alias("day_label"),
        )
    )
    weeks = days.groupBy("week_start", "country_code", "track_uri").agg(
        F.coalesce(
            sort_key_value(
                F.min(
                    F.when(
                        F.col("day_label").isNotNull(),
                        sort_key(
                            sort_key_value(F.col("day_label"), 0),
                            "chart_date",
                            sort_key_value(F.col("day_label"), 1),
                        ),
                    )
                ),
                2,
            ),
            F.lit(UNKNOWN),
        ).alias("label_name_norm"),
        F.coalesce(F.sum("day_streams"), F.lit(0)).cast("long").alias("weekly_streams"),
        F.count_if(F.col("day_streams").isNotNull()).alias("days_with_streams"),
        F.count(F.lit(1)).alias("days_on_chart"),
        F.count_if(F.col("day_rank") <= 10).alias("days_top10"),
        F.min("day_rank").alias("best_rank"),
    )
    song_weeks = Window.partitionBy("country_code", "track_uri").orderBy("week_start")
    charted_prev = F.coalesce(
        F.lag("week_start").over(song_weeks) == F.date_sub("week_start", 7), F.lit(False)
    )
    prev_streams = F.when(F.col("charted_prev_week"), F.lag("weekly_streams").over(song_weeks))
    prev_rank = F.when(F.col("charted_prev_week"), F.lag("best_rank").over(song_weeks))
    growth = F.try_divide(
        F.col("weekly_streams").cast("double"),
        F.nullif(F.col("prev_week_streams"), F.lit(0)).cast("double"),
    ) - F.lit(1.0)
    clamped = F.least(F.greatest(F.coalesce("stream_growth_wow", F.lit(0.0)), F.lit(-0.5)), F.lit(1.0))
    releases = song_dim.select("track_uri", iso_monday("release_date").alias("_release_monday"))
    return (
        weeks.withColumn("charted_prev_week", charted_prev)
        .withColumn("prev_week_streams", prev_streams)
        .withColumn("prev_week_best_rank", prev_rank)
        .withColumn("chart_week_no", F.row_number().over(song_weeks).cast("long"))
        .withColumn(
            "stream_gain_wow",
            F.col("weekly_streams") - F.coalesce(F.col("prev_week_streams"), F.lit(0)),
        )
        .withColumn("stream_growth_wow", growth)
        .withColumn("heat_score", F.col("weekly_streams").cast("double") * (F.lit(1.0) + clamped))
        .join(releases, "track_uri", "left")
        .withColumn(
            "weeks_since_release",
            (F.datediff("week_start", "_release_monday") / 7).cast("int"),
        )
        .withColumn("week_date_key", yyyymmdd("week_start"))
        .select(*FACT_SONG_COLUMNS)
    )


FACT_ARTIST_COLUMNS = [
    "week_date_key", "country_code", "artist_uri", "days_on_chart", "days_top20", "best_rank",
    "avg_rank", "rank_sum", "rank_points", "presence_score",
]


def fact_artist_weekly(positions: DataFrame) -> DataFrame:
    """Weekly artist fact per ISO week, market ('global' kept) and artist.

    Each day first collapses to the artist's best rank; ``rank_points`` gives
    200 for a day at rank 1, and ``presence_score`` counts rank-1-equivalent
    days.
    """
    days = (
        positions.withColumn("week_start", iso_monday("chart_date"))
        .repartition("country_code", "week_start", "artist_uri")
        .groupBy("week_start", "country_code", "artist_uri", "chart_date")
        .agg(F.min("rank").alias("day_rank"))
    )
    return (
        days.groupBy("week_start", "country_code", "artist_uri")
        .agg(
            F.count(F.lit(1)).alias("days_on_chart"),
            F.count_if(F.col("day_rank") <= 20).alias("days_top20"),
            F.min("day_rank").alias("best_rank"),
            F.sum("day_rank").cast("long").alias("rank_sum"),
            F.sum(F.lit(CHART_SIZE + 1) - F.col("day_rank")).cast("long").alias("rank_points"),
        )
        .withColumn("avg_rank", F.col("rank_sum") / F.col("days_on_chart"))
        .withColumn("presence_score", F.col("rank_points") / F.lit(float(CHART_SIZE)))
        .withColumn("week_date_key", yyyymmdd("week_start"))
        .select(*FACT_ARTIST_COLUMNS)
    )


def week_monday_of_key(key: str = "week_date_key"):
    """The Monday a ``yyyymmdd`` week key stands for, as a date."""
    return F.to_date(F.col(key).cast("string"), "yyyyMMdd")


# Reference SQL (DuckDB) of the archived artist side, window from 2026-01-05.
ARTIST_CHART_POSITIONS_SQL = """
SELECT CAST(date AS DATE) AS chart_date, lower(replace(country, 'İ', 'i')) AS country_code,
       uri AS artist_uri, CAST(rank AS INTEGER) AS rank, CAST(rank AS INTEGER) <= 20 AS is_top20
FROM charts_artists_daily
WHERE CAST(date AS DATE) >= DATE '2026-01-05'
"""

FACT_ARTIST_WEEKLY_SQL = """
WITH days AS (
  SELECT CAST(date_trunc('week', chart_date) AS DATE) AS week_start, country_code, artist_uri,
         chart_date, min(rank) AS day_rank
  FROM artist_chart_positions GROUP BY ALL
)
SELECT CAST(strftime(week_start, '%Y%m%d') AS INTEGER) AS week_date_key, country_code, artist_uri,
       count(*) AS days_on_chart, count(*) FILTER (WHERE day_rank <= 20) AS days_top20,
       min(day_rank) AS best_rank, sum(day_rank)::DOUBLE / count(*) AS avg_rank,
       CAST(sum(day_rank) AS BIGINT) AS rank_sum, CAST(sum(201 - day_rank) AS BIGINT) AS rank_points,
       sum(201 - day_rank) / 200.0 AS presence_score
FROM days GROUP BY week_start, country_code, artist_uri
"""

DIM_ARTIST_CHARTED_SQL = """
SELECT p.artist_uri, coalesce(a.artist_name, p.chart_name) AS artist_name
FROM (SELECT uri AS artist_uri,
             arg_max(artist_name, (CAST(date AS DATE), artist_name)) FILTER (WHERE artist_name IS NOT NULL) AS chart_name
      FROM charts_artists_daily WHERE CAST(date AS DATE) >= DATE '2026-01-05' GROUP BY uri) p
LEFT JOIN artists a ON a.artist_uri = p.artist_uri
"""

# Reference SQL (DuckDB) of the archived song side.  ``staged_song_chart`` and
# ``song_uri_map`` are the main models; the window here starts 2026-01-05 and
# as_of is the day after the latest song-chart day.
ARCHIVED_CANONICAL_SQL = """
SELECT s.chart_date, s.country_code, coalesce(m.song_id, s.track_uri) AS track_uri,
       coalesce(lower(replace(s.label, 'İ', 'i')), '(unknown)') AS label_name_norm,
       s.label, s.chart_rank, s.streams, s.release_date
FROM staged_song_chart s
LEFT JOIN song_uri_map m ON m.track_uri = s.track_uri
WHERE s.chart_date >= DATE '2026-01-05'
"""

SONG_CHART_POSITIONS_SQL = """
SELECT chart_date, country_code, track_uri, label_name_norm, chart_rank AS rank, streams,
       chart_rank <= 10 AS is_top10, chart_rank <= 20 AS is_top20
FROM archived_canonical
"""

DIM_SONG_EARLIEST_RELEASE_SQL = """
WITH chart_release AS (
  SELECT track_uri, min(release_date) AS r FROM archived_canonical GROUP BY track_uri
), as_of AS (
  SELECT max(CAST(date AS DATE)) + 1 AS d FROM charts_songs_daily
), members AS (
  SELECT s.track_uri, s.track_name, split_part(s.artist_names, '|', 1) AS primary_artist_name,
         least(s.release_date, c.r) AS earliest, false AS is_unknown_song
  FROM staged_songs s LEFT JOIN chart_release c USING (track_uri)
  UNION ALL
  SELECT c.track_uri, NULL, NULL, c.r, true
  FROM chart_release c WHERE c.track_uri NOT IN (SELECT track_uri FROM staged_songs)
)
SELECT track_uri, track_name, primary_artist_name,
       CASE WHEN earliest >= DATE '1900-01-01'
             AND earliest <= CAST((SELECT d FROM as_of) + INTERVAL 12 MONTH AS DATE)
            THEN earliest END AS release_date,
       is_unknown_song
FROM members
"""

FACT_SONG_WEEKLY_SQL = """
WITH pos AS (
  SELECT *, CAST(date_trunc('week', chart_date) AS DATE) AS week_start FROM song_chart_positions
), days AS (
  SELECT week_start, country_code, track_uri, chart_date, sum(streams) AS day_streams, min(rank) AS day_rank
  FROM pos GROUP BY ALL
), weeks AS (
  SELECT week_start, country_code, track_uri,
         CAST(coalesce(sum(day_streams), 0) AS BIGINT) AS weekly_streams,
         count(*) FILTER (WHERE day_streams IS NOT NULL) AS days_with_streams,
         count(*) AS days_on_chart,
         count(*) FILTER (WHERE day_rank <= 10) AS days_top10,
         min(day_rank) AS best_rank
  FROM days GROUP BY ALL
), labels AS (
  SELECT week_start, country_code, track_uri,
         arg_min(label_name_norm, (rank, chart_date, label_name_norm))
           FILTER (WHERE label_name_norm <> '(unknown)') AS label
  FROM pos GROUP BY ALL
), lagged AS (
  SELECT w.*, coalesce(l.label, '(unknown)') AS label_name_norm,
         coalesce(lag(w.week_start) OVER s = w.week_start - 7, false) AS charted_prev_week,
         lag(w.weekly_streams) OVER s AS lag_streams, lag(w.best_rank) OVER s AS lag_rank,
         row_number() OVER s AS chart_week_no
  FROM weeks w JOIN labels l
    ON l.week_start = w.week_start AND l.country_code IS NOT DISTINCT FROM w.country_code
   AND l.track_uri IS NOT DISTINCT FROM w.track_uri
  WINDOW s AS (PARTITION BY w.country_code, w.track_uri ORDER BY w.week_start)
), scored AS (
  SELECT *, CASE WHEN charted_prev_week THEN lag_streams END AS prev_week_streams,
         CASE WHEN charted_prev_week THEN lag_rank END AS prev_week_best_rank
  FROM lagged
), grown AS (
  SELECT *, weekly_streams::DOUBLE / nullif(prev_week_streams, 0)::DOUBLE - 1 AS stream_growth_wow FROM scored
)
SELECT CAST(strftime(g.week_start, '%Y%m%d') AS INTEGER) AS week_date_key, g.country_code, g.track_uri,
       g.label_name_norm, g.weekly_streams, g.days_with_streams, g.prev_week_streams,
       g.weekly_streams - coalesce(g.prev_week_streams, 0) AS stream_gain_wow,
       g.days_on_chart, g.days_top10, g.best_rank, g.charted_prev_week, g.prev_week_best_rank,
       g.stream_growth_wow,
       g.weekly_streams * (1 + least(greatest(coalesce(g.stream_growth_wow, 0), -0.5), 1.0)) AS heat_score,
       g.chart_week_no,
       CAST((g.week_start - CAST(date_trunc('week', d.release_date) AS DATE)) / 7 AS INTEGER) AS weeks_since_release
FROM grown g LEFT JOIN dim_song_earliest_release d ON d.track_uri = g.track_uri
"""

ARCHIVED_SONG_MODELS = [
    ("archived_canonical", ARCHIVED_CANONICAL_SQL),
    ("song_chart_positions", SONG_CHART_POSITIONS_SQL),
    ("dim_song_earliest_release", DIM_SONG_EARLIEST_RELEASE_SQL),
]

DIM_LABEL_GROUPS_SQL = """
WITH r AS (
  SELECT label_name_norm, label,
         regexp_replace(split_part(label_name_norm, '/', 1), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS label_group_norm,
         regexp_replace(split_part(label, '/', 1), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS group_spelling
  FROM archived_canonical
), names AS (
  SELECT label_name_norm, label FROM r WHERE label IS NOT NULL GROUP BY label_name_norm, label
  QUALIFY row_number() OVER (PARTITION BY label_name_norm ORDER BY count(*) DESC, label) = 1
), groups AS (
  SELECT label_group_norm, group_spelling FROM r WHERE group_spelling IS NOT NULL
  GROUP BY label_group_norm, group_spelling
  QUALIFY row_number() OVER (PARTITION BY label_group_norm ORDER BY count(*) DESC, group_spelling) = 1
), norms AS (
  SELECT DISTINCT label_name_norm, label_group_norm FROM r
)
SELECT n.label_name_norm, coalesce(nm.label, '(unknown)') AS label_name, n.label_group_norm,
       coalesce(g.group_spelling, '(unknown)') AS label_group
FROM norms n
LEFT JOIN names nm ON nm.label_name_norm = n.label_name_norm
LEFT JOIN groups g ON g.label_group_norm = n.label_group_norm
"""

ARCHIVED_SONG_MODELS.append(("dim_label_groups", DIM_LABEL_GROUPS_SQL))


def archived_models(window_start: str) -> list[tuple[str, str]]:
    """The archived reference models for a window starting at ``window_start``."""
    models = ARCHIVED_SONG_MODELS + [
        ("artist_chart_positions", ARTIST_CHART_POSITIONS_SQL),
        ("fact_artist_weekly", FACT_ARTIST_WEEKLY_SQL),
        ("dim_artist_charted", DIM_ARTIST_CHARTED_SQL),
        ("fact_song_weekly", FACT_SONG_WEEKLY_SQL),
    ]
    return [(name, sql.replace(REFERENCE_WINDOW_START, window_start)) for name, sql in models]
