"""Deduplication and key resolution of the daily charts.

Song side: a song can hold two positions on one day under one URI (the same
streams at another rank) and can chart under several URIs.  The daily layer
keeps the best-ranked position per day, market and URI, and resolves every URI
to the song's main URI through the catalogue's URI lists.

Artist side: an artist can be listed twice on a day as a second chart history
with its own counters.  For every artist and market that ever collided, all
histories but the oldest are removed, then the best-ranked row per day is kept.

Both daily layers are hash-partitioned by (country_code, week_start, song or
artist).  One such group is one song's or artist's week in one market (at most
seven days times its URIs), so no group grows with the size of a market, a
label or the history, however hot; the weekly roll-ups downstream group by
exactly these keys and reuse the partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmart.functions import iso_monday


def song_uri_map(songs: DataFrame) -> DataFrame:
    """One (track_uri, song_id) row per item of a catalogue song's URI list.

    The list is split on the literal ``|`` with empty items kept; a song
    without a list maps its main URI to itself.  Nothing is deduplicated, so a
    URI listed under two songs yields two rows (a uniqueness check reports it).
    """
    items = F.split(F.coalesce(F.col("all_uris"), F.col("track_uri")), "[|]", -1)
    return songs.select(F.explode(items).alias("track_uri"), F.col("track_uri").alias("song_id"))


def _best_position(df: DataFrame, keys: list[str], tie_break: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("chart_rank").asc_nulls_last(), *tie_break)
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") == 1).drop("_pos")


DAILY_SONG_COLUMNS = [
    "chart_date", "week_start", "country_code", "chart_rank", "track_uri", "song_id",
    "track_name", "artist_names", "label", "streams", "entry_date", "release_date",
]


def daily_song_chart(staged_chart: DataFrame, uri_map: DataFrame) -> DataFrame:
    """One song-chart row per day, market and URI, with week start and song id.

    The best-ranked position wins; the streams of a dropped duplicate are not
    added, since both positions report the same streams.  A URI missing from
    the map is its own song id.  Two URIs of one song on a day stay two rows.
    """
    resolved = (
        staged_chart.withColumn("week_start", iso_monday("chart_date"))
        .join(uri_map.withColumnRenamed("song_id", "_mapped"), "track_uri", "left")
        .withColumn("song_id", F.coalesce(F.col("_mapped"), F.col("track_uri")))
        .drop("_mapped")
        .repartition("country_code", "week_start", "song_id")
    )
    best = _best_position(
        resolved,
        ["country_code", "week_start", "chart_date", "track_uri", "song_id"],
        [F.col("streams").desc_nulls_last()]
        + [F.col(c).asc_nulls_last() for c in ("track_name", "artist_names", "label", "entry_date")],
    )
    return best.select(*DAILY_SONG_COLUMNS)


def artist_histories(staged_chart: DataFrame) -> DataFrame:
    """Rows per (artist_uri, country_code, entry_date): one chart history each."""
    return staged_chart.groupBy("artist_uri", "country_code", "entry_date").agg(
        F.count(F.lit(1)).alias("chart_days")
    )


def artist_collisions(staged_chart: DataFrame) -> DataFrame:
    """Artist and market pairs listed more than once on at least one day."""
    doubled = (
        staged_chart.groupBy("chart_date", "country_code", "artist_uri")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    return doubled.select("artist_uri", "country_code").distinct()


def artist_side_histories(staged_chart: DataFrame) -> DataFrame:
    """Every history but the oldest of each artist and market that collided.

    Histories are ordered by entry date with an undated history last, so a
    real dated history is never dropped in favour of an undated one.  A pair
    that ever collided loses every later history, including re-entries that
    never overlapped.
    """
    histories = artist_histories(staged_chart).join(
        artist_collisions(staged_chart), ["artist_uri", "country_code"], "inner"
    )
    w = Window.partitionBy("artist_uri", "country_code").orderBy(
        F.col("entry_date").asc_nulls_last(), F.col("chart_days").desc()
    )
    return (
        histories.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") > 1)
        .select("artist_uri", "country_code", "entry_date", "chart_days")
    )


ARTIST_CHART_COLUMNS = [
    "chart_date", "country_code", "chart_rank", "artist_uri", "artist_name", "peak_rank",
    "previous_rank", "days_on_chart", "consecutive_days", "entry_status", "peak_date",
    "entry_rank", "entry_date",
]


def daily_artist_chart(staged_chart: DataFrame) -> DataFrame:
    """Side histories removed, then the best-ranked row per day, market and artist.

    Same result as anti-joining ``artist_side_histories``, computed in one pass:
    the staged rows are partitioned once by (artist_uri, country_code), and
    windows inside that partitioning find whether the pair ever collided and
    its oldest dated history.  A row stays when its pair never collided, when
    it belongs to the oldest history, or when its entry date (or key) is NULL,
    which never matches a side history.
    """
    pair = Window.partitionBy("artist_uri", "country_code")
    day = Window.partitionBy("artist_uri", "country_code", "chart_date")
    by_pair = staged_chart.repartition("artist_uri", "country_code")
    flagged = by_pair.withColumn("_doubled", F.count(F.lit(1)).over(day) > 1).select(
        "*",
        F.max("_doubled").over(pair).alias("_collided"),
        F.min("entry_date").over(pair).alias("_oldest"),
    )
    keep = (
        ~F.col("_collided")
        | F.col("entry_date").isNull()
        | F.col("artist_uri").isNull()
        | F.col("country_code").isNull()
        | (F.col("entry_date") == F.col("_oldest"))
    )
    kept = (
        flagged.filter(keep)
        .drop("_doubled", "_collided", "_oldest")
        .withColumn("week_start", iso_monday("chart_date"))
        .repartition("country_code", "week_start", "artist_uri")
    )
    best = _best_position(
        kept,
        ["country_code", "week_start", "chart_date", "artist_uri"],
        [F.col(c).asc_nulls_last() for c in ("entry_date", "artist_name", "days_on_chart")],
    )
    return best.select(*ARTIST_CHART_COLUMNS, "week_start")


# Reference SQL (DuckDB) of the cleaning models.
SONG_URI_MAP_SQL = """
SELECT unnest(string_split(coalesce(all_uris, track_uri), '|')) AS track_uri,
       track_uri AS song_id
FROM songs
"""

DAILY_SONG_CHART_SQL = """
SELECT d.chart_date, CAST(date_trunc('week', d.chart_date) AS DATE) AS week_start,
       d.country_code, d.chart_rank, d.track_uri,
       coalesce(m.song_id, d.track_uri) AS song_id,
       d.track_name, d.artist_names, d.label, d.streams, d.entry_date, d.release_date
FROM (
  SELECT * FROM staged_song_chart
  QUALIFY row_number() OVER (PARTITION BY chart_date, country_code, track_uri
                             ORDER BY chart_rank, streams DESC NULLS LAST, track_name, artist_names,
                                      label, entry_date) = 1
) d
LEFT JOIN song_uri_map m ON m.track_uri = d.track_uri
"""

ARTIST_HISTORIES_SQL = """
SELECT artist_uri, country_code, entry_date, count(*) AS chart_days
FROM staged_artist_chart
GROUP BY artist_uri, country_code, entry_date
"""

ARTIST_COLLISIONS_SQL = """
SELECT DISTINCT artist_uri, country_code
FROM staged_artist_chart
GROUP BY chart_date, country_code, artist_uri
HAVING count(*) > 1
"""

ARTIST_SIDE_HISTORIES_SQL = """
SELECT h.artist_uri, h.country_code, h.entry_date, h.chart_days
FROM artist_histories h
JOIN artist_collisions c ON c.artist_uri = h.artist_uri AND c.country_code = h.country_code
QUALIFY row_number() OVER (PARTITION BY h.artist_uri, h.country_code
                           ORDER BY h.entry_date ASC NULLS LAST) > 1
"""

DAILY_ARTIST_CHART_SQL = """
SELECT s.chart_date, s.country_code, s.chart_rank, s.artist_uri, s.artist_name, s.peak_rank,
       s.previous_rank, s.days_on_chart, s.consecutive_days, s.entry_status, s.peak_date,
       s.entry_rank, s.entry_date
FROM staged_artist_chart s
LEFT JOIN artist_side_histories x
  ON x.artist_uri = s.artist_uri AND x.country_code = s.country_code AND x.entry_date = s.entry_date
WHERE x.artist_uri IS NULL
QUALIFY row_number() OVER (PARTITION BY s.chart_date, s.country_code, s.artist_uri
                           ORDER BY s.chart_rank, s.entry_date, s.artist_name, s.days_on_chart) = 1
"""
