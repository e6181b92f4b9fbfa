"""Brings stored gold tables up to date with chart rows that have landed since.

For every table it is worked out which of its groups the new rows can change: market-weeks,
songs or artists.  Those groups are built anew from all their chart rows, by the same functions
as in a full build, and compared with what is stored.  Only rows that differ are published."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.functions import iso_monday
from chartmart.operators import cleaning, dimensions, facts, staging
from chartmart.plans.pipeline import BY_MONTH, GOLD_TABLES
from chartmart.plans.warehouse import MainWarehouse
from chartmart.sources import store
from chartmart.sources.raw import LOADED_AT

MARKET_WEEK = ["country_code", "week_start"]
PAIR = ["artist_uri", "country_code"]
#: What tells the rows of a table apart; dimensions hold catalogue and charted members.
KEYS = {
    "mart_songs_weekly": [*MARKET_WEEK, "song_id"],
    "mart_artist_country_weekly_presence": [*MARKET_WEEK, "artist_uri"],
    "mart_song_chart_lifespan": ["song_id", "country_code"],
    "dim_song": ["song_id", "is_unknown_song"],
    "dim_artist": ["artist_uri", "is_unknown_artist"],
}


def _only(rows: DataFrame, groups: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``groups`` (all its columns, NULLs being equal), or with 'left_anti' all others."""
    same = [F.col(c).eqNullSafe(F.col(f"_in_{c}")) for c in groups.columns]
    return rows.join(groups.toDF(*[f"_in_{c}" for c in groups.columns]), reduce(and_, same), how)


def _differences(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that differ, as structs ``old`` and ``new``."""
    sides = [df.select(*keys, F.struct(*new.columns).alias(side)) for side, df in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select("old", "new").checkpoint()


def _weeks(chart: DataFrame) -> DataFrame:
    return chart.withColumn("week_start", iso_monday("chart_date"))


def _songs_weekly(wh: MainWarehouse, landed: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Market-weeks with new rows, and the weeks after them, which look back at them."""
    touched = _weeks(landed).select(*MARKET_WEEK).distinct().checkpoint()

    def around(*weeks: int) -> DataFrame:
        return touched.select("country_code", F.explode(F.array(*[F.date_add("week_start", 7 * w) for w in weeks])).alias("week_start")).distinct()

    # The scan skips everything before the first week that is needed.
    first = touched.agg(F.date_sub(F.min("week_start"), 7).cast("string")).first()[0] or wh.start_date
    chart = staging.staged_song_chart(wh.raw.charts_songs_daily, max(first, wh.start_date))
    chart = _only(_weeks(chart), around(-1, 0, 1)).drop("week_start")
    daily = cleaning.daily_song_chart(chart, wh.song_uri_map)
    weekly = facts.mart_songs_weekly(daily, wh.breakout_top_n, chart.select("country_code", "chart_date"))
    return _only(stored, around(0, 1)), _only(weekly, around(0, 1))


def _lifespans(wh: MainWarehouse, landed: DataFrame, songs: DataFrame, daily: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Songs with new rows, and those that leave the chart as their market's latest day moves on."""
    fresh = facts.mart_song_chart_lifespan(daily, wh.start_date, wh.staged_song_chart.select("country_code", "chart_date"))
    others = _only(stored, songs, "left_anti").filter("is_still_charting")
    # One row per market.
    latest = landed.groupBy(F.col("country_code").alias("_market")).agg(F.max("chart_date").alias("_latest"))
    ended = others.join(F.broadcast(latest), F.col("country_code").eqNullSafe(F.col("_market")) & (F.col("_latest") > F.col("last_chart_date")), "left")
    ended = ended.withColumn("is_still_charting", F.col("_latest").isNull()).select(*stored.columns)
    return _only(stored, songs).unionByName(others), fresh.unionByName(ended)


def _oldest_histories(chart: DataFrame) -> DataFrame:
    """For pairs of artist and market that were listed twice on a day, the history that stays."""
    days = chart.groupBy(*PAIR, "chart_date").agg(F.count(F.lit(1)).alias("rows"), F.min("entry_date").alias("entry"))
    return days.groupBy(*PAIR).agg(F.max("rows").alias("rows"), F.min("entry").alias("entry")).filter("rows > 1").select(*PAIR, "entry")


def _presence(wh: MainWarehouse, before: DataFrame, landed: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Market-weeks with new rows, and all weeks of pairs of which another history now counts."""
    pairs = landed.select(*PAIR).distinct().checkpoint()
    chart = wh.staged_artist_chart
    then, now = (_oldest_histories(_only(rows, pairs)) for rows in (before, chart))
    moved = then.withColumn("at", F.lit(1)).unionByName(now.withColumn("at", F.lit(2)))
    moved = moved.groupBy(*PAIR, "entry").agg(F.sum("at").alias("at")).filter("at < 3").select(*PAIR).distinct()
    touched = _weeks(landed.select(*PAIR, "chart_date").unionByName(_only(chart, moved).select(*PAIR, "chart_date")))
    touched = touched.select(*MARKET_WEEK).distinct().checkpoint()
    listed = _only(_weeks(chart), touched).select(*PAIR).distinct()
    daily = _only(cleaning.daily_artist_chart(_only(chart, listed)), touched)
    fresh = facts.mart_artist_country_weekly_presence(daily, wh.staged_artists)
    # A market's place among an artist's markets depends on all of them.
    old = _only(stored, touched.select("week_start").distinct())
    new = _only(old, touched, "left_anti").unionByName(fresh)
    return old, new.withColumn("country_rank_for_artist_in_week", facts.country_rank())


def update_gold_tables(spark: SparkSession, wh: MainWarehouse, gold_root: str, since: str) -> DataFrame:
    """Bring the gold tables published under ``gold_root`` up to date with chart rows landed from
    ``since`` on (text of a UTC time), and report what changed.

    The stored tables must hold everything that had landed before; catalogues and countries
    must be those of the last build.  Afterwards each table equals a full build from all rows
    of ``wh``.  Returns ``table_name``, ``rows_added``, ``rows_removed``, ``rows_changed`` and
    ``row_count``.  A second run finds nothing to change and publishes nothing."""
    stored = store.read_build(spark, gold_root, GOLD_TABLES)
    is_old = F.coalesce(F.col(LOADED_AT) < F.lit(f"{since}+00:00").cast("timestamp"), F.lit(False))

    def part(condition) -> MainWarehouse:
        charts = {t: getattr(wh.raw, t).filter(condition) for t in ("charts_songs_daily", "charts_artists_daily")}
        return MainWarehouse(replace(wh.raw, **charts), wh.start_date)

    landed, before = part(~is_old), part(is_old)
    # New song ids, and every URI under which these songs chart.
    songs = landed.staged_song_chart.select("track_uri").distinct().join(
        wh.song_uri_map.withColumnRenamed("song_id", "_mapped"), "track_uri", "left"
    ).select(F.coalesce("_mapped", "track_uri").alias("song_id")).distinct().checkpoint()
    uris = _only(wh.song_uri_map, songs).select("track_uri").unionByName(songs.toDF("track_uri")).distinct()
    daily = _only(cleaning.daily_song_chart(_only(wh.staged_song_chart, uris), wh.song_uri_map), songs)
    artists = landed.staged_artist_chart.select("artist_uri").distinct()
    daily_artists = cleaning.daily_artist_chart(_only(wh.staged_artist_chart, artists))

    versions = {
        "mart_songs_weekly": _songs_weekly(wh, landed.staged_song_chart, stored["mart_songs_weekly"]),
        "mart_artist_country_weekly_presence": _presence(
            wh, before.staged_artist_chart, landed.staged_artist_chart, stored["mart_artist_country_weekly_presence"]
        ),
        "mart_song_chart_lifespan": _lifespans(wh, landed.staged_song_chart, songs, daily, stored["mart_song_chart_lifespan"]),
        "dim_song": (
            _only(stored["dim_song"].filter("is_unknown_song"), songs),
            dimensions.dim_song(wh.staged_songs, daily).filter("is_unknown_song"),
        ),
        "dim_artist": (
            _only(stored["dim_artist"].filter("is_unknown_artist"), artists),
            dimensions.dim_artist(wh.staged_artists, daily_artists).filter("is_unknown_artist"),
        ),
    }
    changes = {name: _differences(*sides, KEYS[name]) for name, sides in versions.items()}
    counts = {
        name: df.selectExpr("count_if(old is null)", "count_if(new is null)", "count_if(old is not null and new is not null)").first()
        for name, df in changes.items()
    }
    if any(map(any, counts.values())):
        store.publish_changes(spark, gold_root, changes, KEYS, BY_MONTH)
    sizes = {r["table_name"]: r["row_count"] for r in store.current_versions(spark, gold_root).collect()}
    return spark.createDataFrame(
        [(name, *counts.get(name, (0, 0, 0)), sizes[name]) for name in GOLD_TABLES],
        "table_name string, rows_added long, rows_removed long, rows_changed long, row_count long",
    )
