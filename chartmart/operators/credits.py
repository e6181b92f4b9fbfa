"""Songs and the artists credited for them: streams per artist, and catalogue songs behind
charted URIs that no list names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmart.functions import lower_text, null_if_empty, trim_text
from chartmart.operators import cleaning


def song_credits(staged_chart: DataFrame, songs: DataFrame, uri_map: DataFrame) -> DataFrame:
    """Distinct (song_id, artist_uri): everyone whom the catalogue or any chart row credits."""
    charted = (
        staged_chart.select("track_uri", "artist_uris").distinct()
        .join(uri_map.withColumnRenamed("song_id", "_mapped"), "track_uri", "left")
        .select(F.coalesce("_mapped", "track_uri").alias("song_id"), "artist_uris")
    )
    listed = songs.select(F.col("track_uri").alias("song_id"), "artist_uris")
    return (
        charted.unionByName(listed)
        .select("song_id", F.explode(F.split("artist_uris", "[|]", -1)).alias("artist_uri"))
        .filter(F.col("artist_uri") != "")
        .distinct()
    )


def artist_weekly_streams(daily: DataFrame, credits: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """Weekly streams, songs and best rank per market and credited artist.

    A position counts in full for everyone credited, so artists must not be added up, but
    only once for each, even when its URI belongs to two songs of theirs.  ``daily`` is the
    daily song chart, ``credits`` the result of ``song_credits``."""
    uri_week = ["week_start", "country_code", "track_uri"]
    weeks = daily.filter(F.col("track_uri").isNotNull()).groupBy(*uri_week, "song_id").agg(
        F.sum("streams").alias("streams"), F.min("chart_rank").alias("best_rank")
    )
    # Two songs of one URI have the same positions, so either one's streams are the URI's.
    once = weeks.join(credits, "song_id").groupBy(*uri_week, "artist_uri").agg(
        F.max("streams").alias("streams"), F.min("best_rank").alias("best_rank"), F.collect_set("song_id").alias("songs")
    )
    return (
        once.groupBy("week_start", "country_code", "artist_uri")
        .agg(
            F.sum("streams").cast("long").alias("weekly_streams"),
            F.size(F.array_distinct(F.flatten(F.collect_list("songs")))).cast("long").alias("songs"),
            F.min("best_rank").alias("best_rank"),
        )
        .join(artists_dim.select("artist_uri", "artist_name"), "artist_uri", "left")
        .select("week_start", "country_code", "artist_uri", "artist_name", "weekly_streams", "songs", "best_rank")
    )


def _title_key(c: str) -> Column:
    """A title without differences of case, padding and white space."""
    return null_if_empty(F.regexp_replace(trim_text(lower_text(c)), r"[\p{IsWhite_Space}]+", " "))


def _recording(uri: str) -> list[Column]:
    """What tells whether a chart row and a catalogue song are the same: title and first artist."""
    first_artist = null_if_empty(F.split("artist_uris", "[|]", -1)[0])
    return [F.col("track_uri").alias(uri), _title_key("track_name").alias("title"), first_artist.alias("artist")]


def link_unmapped_songs(staged_chart: DataFrame, songs: DataFrame, uri_map: DataFrame) -> DataFrame:
    """The catalogue song behind each charted URI that ``uri_map`` lacks.

    A song matches when its title and first artist are those of any of the URI's chart rows.
    ``song_id`` is given only when exactly one song matches; ``candidates`` says how many do.
    ``chart_days`` and ``streams`` (outside 'global') show what is at stake."""
    lost = staged_chart.filter(F.col("track_uri").isNotNull()).join(uri_map.select("track_uri"), "track_uri", "left_anti")
    outside = ~F.col("country_code").eqNullSafe(F.lit("global"))
    charted = cleaning.daily_song_chart(lost, uri_map).groupBy("track_uri").agg(
        F.count_distinct("chart_date").alias("chart_days"), F.sum(F.when(outside, F.col("streams"))).alias("streams")
    )
    # A song has one title and artist, so songs can be counted for each of these beforehand.
    known = (
        songs.select(*_recording("song"))
        .filter(F.col("title").isNotNull() & F.col("artist").isNotNull())
        .groupBy("title", "artist")
        .agg(F.count_distinct("song").alias("found"), F.min("song").alias("song"))
    )
    matches = lost.select(*_recording("track_uri")).distinct().join(known, ["title", "artist"]).groupBy("track_uri").agg(
        F.sum("found").alias("found"), F.min("song").alias("song")
    )
    return charted.join(matches, "track_uri", "left").select(
        "track_uri",
        F.coalesce("found", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("found") == 1, F.col("song")).alias("song_id"),
        "chart_days",
        F.col("streams").cast("long").alias("streams"),
    )
