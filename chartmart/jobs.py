"""Runnable jobs: one function per published query, taking (spark, data_dir).

``data_dir`` holds the raw tables as ``<name>.parquet``.  Each job opens the
raw tables, builds the layers it needs and returns the answer as a DataFrame;
nothing is collected.  Jobs that store tables write below a run folder under
the session's ``spark.checkpoint.dir`` (see ``chartmart.sources.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.operators import aliases, cleaning, credits, facts, history, network, profiling, quality
from chartmart.plans import archived_questions as aq
from chartmart.plans import checks, outlook, pipeline, questions
from chartmart.plans.archived_questions import ArchivedWarehouse
from chartmart.plans.warehouse import MainWarehouse
from chartmart.sources import files, loads, store
from chartmart.sources.raw import RAW_COLUMNS, read_table


def _main(spark: SparkSession, data_dir: str) -> MainWarehouse:
    return MainWarehouse.from_dir(spark, data_dir)


# Staging and cleaning layers
def staged_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).staged_song_chart


def staged_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).staged_artist_chart


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).staged_songs


def staged_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).staged_artists


def song_uri_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).song_uri_map


def daily_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).daily_song_chart


def daily_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).daily_artist_chart.select(*cleaning.ARTIST_CHART_COLUMNS)


def artist_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.artist_histories(_main(spark, data_dir).staged_artist_chart)


def artist_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.artist_collisions(_main(spark, data_dir).staged_artist_chart)


def artist_side_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.artist_side_histories(_main(spark, data_dir).staged_artist_chart)


# Dimensions and facts
def build_dim_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).dim_song


def build_dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).dim_artist


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).dim_country


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).dim_date


def dim_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).dim_label


def build_songs_weekly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).mart_songs_weekly


def country_week_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).country_week_completeness


def build_artist_presence_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).mart_artist_country_weekly_presence


def song_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.song_release_dates(_main(spark, data_dir).daily_song_chart)


def build_song_lifespan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).mart_song_chart_lifespan


# Questions
def hottest_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return questions.hottest_songs(
        wh.mart_songs_weekly, wh.dim_song, country="ee", top=5, completeness=wh.country_week_completeness
    )


def hottest_songs_every_country(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return questions.hottest_songs_every_country(
        wh.mart_songs_weekly, wh.dim_song, top=5, completeness=wh.country_week_completeness
    )


def artist_strongest_countries(spark: SparkSession, data_dir: str, artist_name: str | None = None) -> DataFrame:
    wh = _main(spark, data_dir)
    presence = wh.mart_artist_country_weekly_presence
    name = artist_name or questions.strongest_artist(presence, wh.dim_artist, "presence_points")
    return questions.artist_strongest_countries(presence, wh.dim_artist, wh.dim_country, name, top=5)


def artist_top_countries_all(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return questions.artist_top_countries_all(wh.mart_artist_country_weekly_presence, wh.dim_artist)


def consistent_hit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return questions.consistent_hit_labels(wh.mart_songs_weekly, weeks=wh.country_week_completeness)


def breakout_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return questions.breakout_songs(wh.mart_songs_weekly, wh.dim_song, wh.dim_country)


def breakouts_every_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.breakouts_every_country(_main(spark, data_dir).mart_songs_weekly)


def chart_lifespan_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return questions.chart_lifespan_by_country(wh.mart_song_chart_lifespan, wh.dim_country)


def approx_lifespan_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return questions.approx_lifespan_by_country(wh.mart_song_chart_lifespan, wh.dim_country)


# Archived schema
ARCHIVED_WINDOW_START = "2026-01-05"
# Questions over a quarter, a year or a 13-week cohort need more history than
# the reference window holds; they start at the first Monday of the main window.
LONG_WINDOW_START = "2025-01-06"


def data_today(spark: SparkSession, data_dir: str) -> str:
    """'Today' as the data sees it: the day after the latest song-chart day."""
    latest = read_table(spark, data_dir, "charts_songs_daily").agg(
        F.date_add(F.max(F.col("date").cast("date")), 1).cast("string")
    ).first()[0]
    return latest


def _archived(spark: SparkSession, data_dir: str, window_start: str = ARCHIVED_WINDOW_START):
    return ArchivedWarehouse.from_dir(spark, data_dir, window_start, data_today(spark, data_dir))


def song_chart_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archived(spark, data_dir).song_chart_positions


def artist_chart_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archived(spark, data_dir).artist_chart_positions


def dim_song_earliest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archived(spark, data_dir).dim_song


def dim_artist_charted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archived(spark, data_dir).dim_artist


def dim_label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archived(spark, data_dir).dim_label


def build_archived_song_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archived(spark, data_dir).fact_song_weekly


def build_archived_artist_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archived(spark, data_dir).fact_artist_weekly


def hottest_by_heat_score(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _archived(spark, data_dir)
    return aq.hottest_by_heat_score(wh.fact_song_weekly, wh.dim_song, country="ee", top=10)


def country_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _archived(spark, data_dir)
    return aq.country_breakouts(wh.fact_song_weekly, wh.dim_song, country="ee", min_streams=5000, top=10)


def artist_presence_trailing_year(spark: SparkSession, data_dir: str, artist_name: str | None = None) -> DataFrame:
    wh = _archived(spark, data_dir, LONG_WINDOW_START)
    name = artist_name or questions.strongest_artist(wh.fact_artist_weekly, wh.dim_artist, "rank_points")
    return aq.artist_presence_trailing_year(wh.fact_artist_weekly, wh.dim_artist, name, wh.as_of, top=10)


def top10_labels_last_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _archived(spark, data_dir, LONG_WINDOW_START)
    return aq.top10_labels_last_quarter(wh.fact_song_weekly, wh.dim_label, wh.as_of, top=10)


def release_cohort_longevity(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _archived(spark, data_dir, LONG_WINDOW_START)
    return aq.release_cohort_longevity(wh.fact_song_weekly, wh.dim_song, min_songs=50, top=15)


def archived_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return aq.archived_reconciliation_report(_archived(spark, data_dir))


# Data-quality checks
def duplicate_stream_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_stream_conflicts(_main(spark, data_dir).staged_song_chart)


def unmapped_chart_uris(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    wh = _main(spark, data_dir)
    return quality.unmapped_chart_uris(wh.staged_song_chart, wh.song_uri_map, limit)


def grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.grain_duplicates(_main(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.orphan_keys(_main(spark, data_dir))


def warehouse_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.warehouse_test_report(_main(spark, data_dir))


def reconcile_song_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return quality.reconcile_song_streams(wh.daily_song_chart, wh.mart_songs_weekly)


def reconcile_artist_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return quality.reconcile_artist_presence(wh.daily_artist_chart, wh.mart_artist_country_weekly_presence)


def reconcile_weekly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    artists = wh.daily_artist_chart.filter(F.col("country_code") != "global")
    return quality.reconcile_row_counts(wh.daily_song_chart, wh.mart_songs_weekly, "song_id", "songs").unionByName(
        quality.reconcile_row_counts(artists, wh.mart_artist_country_weekly_presence, "artist_uri", "artists")
    )


def entry_status_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return quality.entry_status_violations(wh.staged_song_chart, "songs").unionByName(
        quality.entry_status_violations(wh.staged_artist_chart, "artists")
    )


def release_date_floor_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.release_date_floor_violations(_archived(spark, data_dir).dim_song)


def week_start_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return quality.week_start_alignment(wh.mart_songs_weekly, "build_songs_weekly_mart").unionByName(
        quality.week_start_alignment(wh.mart_artist_country_weekly_presence, "build_artist_presence_mart")
    )


# Profiling and lookups
PROFILE_COUNTRY = "ee"


def song_chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-charted song of the profiled market over the whole window."""
    wh = _main(spark, data_dir)
    staged = wh.staged_song_chart
    market = staged.filter(F.col("country_code") == PROFILE_COUNTRY)
    song = profiling.most_charted(market, ["track_name", "artist_names"]).first()
    if song is None:
        return profiling.song_chart_history(staged, "", "", PROFILE_COUNTRY, wh.start_date, wh.start_date)
    return profiling.song_chart_history(
        staged, song["track_name"], song["artist_names"], PROFILE_COUNTRY, wh.start_date, data_today(spark, data_dir)
    )


def latest_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.latest_chart_rows(_main(spark, data_dir).raw.charts_songs_daily, PROFILE_COUNTRY, top=20)


def duplicate_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_artist_rows(_main(spark, data_dir).staged_artist_chart)


def artist_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories of the most-charted artist name of the profiled market."""
    staged = _main(spark, data_dir).staged_artist_chart
    market = staged.filter(F.col("country_code") == PROFILE_COUNTRY)
    artist = profiling.most_charted(market, ["artist_name"]).first()
    name = "" if artist is None else artist["artist_name"]
    return profiling.artist_history_profile(staged, name, PROFILE_COUNTRY)


def collision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.collision_summary(_main(spark, data_dir).staged_artist_chart)


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _main(spark, data_dir).raw
    return profiling.raw_row_counts(
        {
            "charts_songs_daily": raw.charts_songs_daily,
            "charts_artists_daily": raw.charts_artists_daily,
            "songs": raw.songs,
            "artists": raw.artists,
        }
    )


def approx_weekly_distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_weekly_distinct_songs(_main(spark, data_dir).daily_song_chart)


# Loads, builds and sources.  Jobs that store tables write below a fresh run
# folder in the session's shared workspace.
def _incoming(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in RAW_COLUMNS}


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    root = store.new_run_folder(spark, "raw")
    return loads.load_raw_tables(spark, _incoming(spark, data_dir), root)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    from chartmart.sources import store

    root = store.new_run_folder(spark, "gold")
    return pipeline.build_warehouse(spark, _main(spark, data_dir), root)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    from chartmart.sources import store

    root = store.new_run_folder(spark, "warehouse")
    countries = _main(spark, data_dir).raw.countries
    return pipeline.refresh_warehouse(spark, _incoming(spark, data_dir), countries, root)


def parquet_source_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.parquet_source_views(spark, data_dir)


def song_alias_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from chartmart.sources import store

    store.ensure_checkpoint_dir(spark)
    raw = _main(spark, data_dir).raw
    return aliases.song_alias_components(raw.songs, raw.charts_songs_daily)


def weekly_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.weekly_label_share(_main(spark, data_dir).mart_songs_weekly)


def artist_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return questions.artist_breakouts(wh.mart_artist_country_weekly_presence, wh.dim_artist)


# History, credits and outlook
def restated_chart_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return history.restated_chart_weeks(wh.raw.charts_songs_daily, wh.song_uri_map)


def artist_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _main(spark, data_dir).raw
    return history.artist_name_history(raw.charts_artists_daily, raw.artists)


def artist_weekly_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    credited = credits.song_credits(wh.staged_song_chart, wh.staged_songs, wh.song_uri_map)
    return credits.artist_weekly_streams(wh.daily_song_chart, credited, wh.dim_artist)


def link_unmapped_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    return credits.link_unmapped_songs(wh.staged_song_chart, wh.staged_songs, wh.song_uri_map)


def market_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.market_lead_lag(_main(spark, data_dir).mart_song_chart_lifespan)


def forecast_weekly_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.forecast_weekly_streams(_main(spark, data_dir).mart_songs_weekly)


def next_market_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.next_market_entries(_main(spark, data_dir).daily_song_chart)


def artist_collaboration_network(spark: SparkSession, data_dir: str) -> DataFrame:
    store.ensure_checkpoint_dir(spark)
    wh = _main(spark, data_dir)
    credited = credits.song_credits(wh.staged_song_chart, wh.staged_songs, wh.song_uri_map)
    charted = wh.staged_song_chart.select("track_uri").filter(F.col("track_uri").isNotNull()).distinct()
    charted = charted.join(wh.song_uri_map.withColumnRenamed("song_id", "_mapped"), "track_uri", "left")
    songs = charted.select(F.coalesce("_mapped", "track_uri").alias("song_id"))
    return network.collaboration_network(credited, songs, wh.dim_artist)


def lost_chart_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _main(spark, data_dir)
    lost = {
        "songs": history.lost_chart_positions(wh.staged_song_chart, "track_uri", wh.start_date),
        "artists": history.lost_chart_positions(wh.staged_artist_chart, "artist_uri", wh.start_date),
    }
    songs, artists = (df.select(F.lit(chart).alias("chart"), "*") for chart, df in lost.items())
    return songs.unionByName(artists)


def answer_business_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and publishes the gold tables, then answers from what was stored."""
    root = store.new_run_folder(spark, "gold")
    pipeline.build_warehouse(spark, _main(spark, data_dir), root)
    return questions.answer_business_questions(store.read_build(spark, root, pipeline.GOLD_TABLES))
