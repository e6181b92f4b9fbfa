"""Dimensions of the main warehouse: song, artist, country, date and label.

Dimensions use natural keys.  Charted songs and artists missing from the
catalogue become explicit unknown members, so inner joins from the facts never
lose rows.  The country list is fixed in size (about 300 rows) and is the only
dimension broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.functions import (
    iso_monday,
    lower_text,
    max_by_present,
    min_by_present,
    most_common,
    null_if_empty,
    trim_text,
)

DIM_SONG_COLUMNS = [
    "song_id", "track_name", "artist_names", "artist_uris", "label", "release_date",
    "uri_count", "is_unknown_song",
]


def dim_song(songs: DataFrame, daily: DataFrame) -> DataFrame:
    """Catalogue songs with their URI count, plus charted song ids missing
    from the catalogue, described by their best-ranked chart rows."""
    known = songs.select(
        F.col("track_uri").alias("song_id"),
        "track_name",
        "artist_names",
        "artist_uris",
        "label",
        "release_date",
        F.coalesce(F.size(F.split("all_uris", "[|]", -1)), F.lit(1)).cast("long").alias("uri_count"),
        F.lit(False).alias("is_unknown_song"),
    )
    missing = daily.join(
        songs.select(F.col("track_uri").alias("song_id")), "song_id", "left_anti"
    )
    unknown = missing.groupBy("song_id").agg(
        min_by_present("track_name", "chart_rank", "chart_date").alias("track_name"),
        min_by_present("artist_names", "chart_rank", "chart_date").alias("artist_names"),
        F.lit(None).cast("string").alias("artist_uris"),
        min_by_present("label", "chart_rank", "chart_date").alias("label"),
        F.min("release_date").alias("release_date"),
        F.lit(1).cast("long").alias("uri_count"),
        F.lit(True).alias("is_unknown_song"),
    )
    return known.unionByName(unknown.select(*DIM_SONG_COLUMNS))


def dim_artist(artists: DataFrame, daily_artists: DataFrame) -> DataFrame:
    """Catalogue artists, plus charted artists missing from the catalogue under
    their latest chart spelling.  Names are not unique; the URI is the key."""
    known = artists.select("artist_uri", "artist_name", F.lit(False).alias("is_unknown_artist"))
    unknown = (
        daily_artists.join(artists.select("artist_uri"), "artist_uri", "left_anti")
        .groupBy("artist_uri")
        .agg(max_by_present("artist_name", "chart_date").alias("artist_name"))
        .withColumn("is_unknown_artist", F.lit(True))
    )
    return known.unionByName(unknown)


def dim_country(countries: DataFrame) -> DataFrame:
    """Countries keyed by lower-case ISO-2 code, plus the 'global' chart,
    which is a chart of its own and never a total of the countries."""
    listed = countries.select(
        F.lower("alpha_2").alias("country_code"),
        F.upper("alpha_2").alias("iso_alpha2"),
        F.col("alpha_3").alias("iso_alpha3"),
        F.col("name").alias("country_name"),
        null_if_empty("region").alias("region"),
        null_if_empty("sub_region").alias("sub_region"),
    )
    spark = countries.sparkSession
    global_row = spark.createDataFrame(
        [("global", None, None, "Global", None, None)], schema=listed.schema
    )
    return listed.unionByName(global_row)


def dim_date(*daily_layers: DataFrame) -> DataFrame:
    """One row per day from the Monday of the first chart week to the Sunday
    of the last, with calendar and ISO-week attributes (English names)."""
    dates = None
    for layer in daily_layers:
        part = layer.select("chart_date")
        dates = part if dates is None else dates.unionByName(part)
    bounds = dates.agg(
        iso_monday(F.min("chart_date")).alias("lo"),
        F.date_add(iso_monday(F.max("chart_date")), 6).alias("hi"),
    )
    days = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    d = F.col("date_key")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.weekofyear(d).alias("iso_week"),
        (F.weekday(d) + 1).cast("long").alias("iso_day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        iso_monday(d).alias("week_start"),
        F.date_add(iso_monday(d), 6).alias("week_end"),
    )


def label_key(c: str = "label"):
    """Normalised label: trimmed and lower-cased, so case and padding never matter."""
    return lower_text(trim_text(c))


def dim_label(song_dim: DataFrame) -> DataFrame:
    """One row per normalised label of the song dimension with its commonest
    spelling, its parent group (text before the first '/') and song count."""
    return (
        song_dim.filter(F.col("label").isNotNull())
        .groupBy(label_key().alias("label_key"))
        .agg(most_common("label").alias("label_name"), F.count(F.lit(1)).alias("song_count"))
        .select(
            "label_key",
            "label_name",
            F.substring_index("label_name", "/", 1).alias("label_group"),
            "song_count",
        )
    )


# Reference SQL (DuckDB) of the dimensions.
DIM_SONG_SQL = """
SELECT track_uri AS song_id, track_name, artist_names, artist_uris, label, release_date,
       CAST(coalesce(len(string_split(all_uris, '|')), 1) AS BIGINT) AS uri_count,
       false AS is_unknown_song
FROM staged_songs
UNION ALL
SELECT song_id,
       arg_min(track_name, (chart_rank, chart_date, track_name)) FILTER (WHERE track_name IS NOT NULL),
       arg_min(artist_names, (chart_rank, chart_date, artist_names)) FILTER (WHERE artist_names IS NOT NULL),
       NULL, arg_min(label, (chart_rank, chart_date, label)) FILTER (WHERE label IS NOT NULL),
       min(release_date), 1, true
FROM daily_song_chart d
WHERE NOT EXISTS (SELECT 1 FROM staged_songs s WHERE s.track_uri = d.song_id)
GROUP BY song_id
"""

DIM_ARTIST_SQL = """
SELECT artist_uri, artist_name, false AS is_unknown_artist FROM staged_artists
UNION ALL
SELECT artist_uri, arg_max(artist_name, (chart_date, artist_name)) FILTER (WHERE artist_name IS NOT NULL), true
FROM daily_artist_chart d
WHERE NOT EXISTS (SELECT 1 FROM staged_artists a WHERE a.artist_uri = d.artist_uri)
GROUP BY artist_uri
"""

DIM_COUNTRY_SQL = """
SELECT lower(alpha_2) AS country_code, upper(alpha_2) AS iso_alpha2, alpha_3 AS iso_alpha3,
       name AS country_name, nullif(region, '') AS region, nullif(sub_region, '') AS sub_region
FROM countries
UNION ALL
SELECT 'global', NULL, NULL, 'Global', NULL, NULL
"""

DIM_LABEL_SQL = """
SELECT label_key, label_name, split_part(label_name, '/', 1) AS label_group, song_count
FROM (
  SELECT label_key, count(*) AS song_count,
         (SELECT label FROM dim_song s2
          WHERE s2.label IS NOT NULL
            AND lower(replace(regexp_replace(s2.label, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), 'İ', 'i')) = k.label_key
          GROUP BY label ORDER BY count(*) DESC, label LIMIT 1) AS label_name
  FROM (SELECT lower(replace(regexp_replace(label, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), 'İ', 'i')) AS label_key
        FROM dim_song WHERE label IS NOT NULL) k
  GROUP BY label_key
)
"""

DIM_DATE_SQL = """
WITH bounds AS (
  SELECT CAST(date_trunc('week', min(chart_date)) AS DATE) AS lo,
         CAST(date_trunc('week', max(chart_date)) AS DATE) + 6 AS hi
  FROM (SELECT chart_date FROM daily_song_chart UNION ALL SELECT chart_date FROM daily_artist_chart)
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
)
SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       CAST(isodow(d) AS BIGINT) AS iso_day_of_week, dayname(d) AS day_name,
       CAST(date_trunc('week', d) AS DATE) AS week_start,
       CAST(date_trunc('week', d) AS DATE) + 6 AS week_end
FROM days
"""
