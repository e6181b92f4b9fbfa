"""Each warehouse rule on small hand-built rows with answers worked out by hand.

All chart rows, names and URIs here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartmart.functions import lenient_date, lower_text, round_half_away, round_ratio, trim_text
from chartmart.operators import archived, cleaning, dimensions, facts, quality, staging
from chartmart.plans import questions
from chartmart.sources.raw import RAW_COLUMNS, raw_schema

LOADED = dt.datetime(2026, 1, 1, 12, 0, 0)


def raw(spark, table, rows):
    """A raw table with text columns; unspecified columns get plain values."""
    defaults = {
        "peak_rank": "1", "previous_rank": "1", "days_on_chart": "1", "consecutive_days": "1",
        "entry_status": "NO_CHANGE", "peak_date": "2025-01-01", "entry_rank": "1",
        "entry_date": "2025-01-01", "country": "ee", "artist_names": "Made Up Artist",
        "artist_name": "Made Up Artist", "track_name": "Made Up Song", "streams": "100",
    }
    full = []
    for r in rows:
        full.append(tuple(str(r[c]) if r.get(c) is not None else (None if c in r else defaults.get(c))
                          for c in RAW_COLUMNS[table]) + (LOADED,))
    return spark.createDataFrame(full, raw_schema(table))


def songs(spark, rows):
    return staging.staged_songs(raw(spark, "songs", rows))


def daily(spark, chart_rows, song_rows=()):
    staged = staging.staged_song_chart(raw(spark, "charts_songs_daily", chart_rows))
    catalogue = songs(spark, list(song_rows) or [{"track_uri": "t:none"}])
    return cleaning.daily_song_chart(staged, cleaning.song_uri_map(catalogue))


def test_text_and_date_rules(spark):
    df = spark.createDataFrame(
        [(" Acme ", "2020/01/05", "EE"), ("  ", "2020", "İSTANBUL"), (None, "2020-05", "x"),
         ("x", "0000", "x"), ("x", "2021-02-30", "x")],
        "label string, release string, country string",
    )
    got = df.select(
        F.nullif(trim_text("label"), F.lit("")).alias("label"),
        lenient_date("release").alias("release"),
        lower_text("country").alias("country"),
    ).collect()
    assert [r.label for r in got] == ["Acme", None, None, "x", "x"]
    assert [r.release for r in got] == [dt.date(2020, 1, 5), None, None, None, None]
    assert got[0].country == "ee" and got[1].country == "istanbul"


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(201 / 200, 2), (-0.04, 1), (0.25, 1), (-0.25, 1)], "x double, d int")
    got = [df.select(round_half_away("x", d)).collect()[i][0] for i, d in enumerate([2, 1, 1, 1])]
    # As a double, 201/200 lies just below 1.005.
    assert got == [1.0, 0.0, 0.3, -0.3]
    assert str(got[1]) == "0.0"


def test_ratios_round_from_their_parts(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (1, 0), (None, 2)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [1.01, -1.01, 0.33, None, None]


def test_streams_reconcile_where_the_country_is_unknown(spark):
    schema = "week_start date, country_code string, {} long"
    monday = dt.date(2025, 1, 6)
    daily = spark.createDataFrame([(monday, None, 5), (monday, None, 2), (monday, "ee", 3)], schema.format("streams"))
    weekly = spark.createDataFrame([(monday, None, 7), (monday, "ee", 4), (monday, "lv", 1)], schema.format("weekly_streams"))
    got = quality.reconcile_song_streams(daily, weekly).orderBy("country_code").collect()
    assert [tuple(r) for r in got] == [(monday, "ee", 3, 4), (monday, "lv", None, 1)]


def test_staging_previous_rank_and_window(spark):
    rows = raw(spark, "charts_songs_daily", [
        {"date": "2025-01-02", "country": "EE", "rank": "1", "uri": "t:1", "previous_rank": "-1", "label": "  "},
        {"date": "2024-12-31", "rank": "1", "uri": "t:2"},
    ])
    got = staging.staged_song_chart(rows).collect()
    assert len(got) == 1
    assert (got[0].country_code, got[0].previous_rank, got[0].label) == ("ee", None, None)


def test_same_uri_twice_a_day_main_keeps_one_archived_sums(spark):
    chart = [
        {"date": "2025-01-06", "rank": "3", "uri": "t:1", "streams": "100"},
        {"date": "2025-01-06", "rank": "7", "uri": "t:1", "streams": "100"},
    ]
    d = daily(spark, chart).collect()
    assert [(r.chart_rank, r.streams) for r in d] == [(3, 100)]
    staged = staging.staged_song_chart(raw(spark, "charts_songs_daily", chart), "2025-01-06")
    rows = archived.canonical_song_rows(staged, cleaning.song_uri_map(songs(spark, [{"track_uri": "t:1"}])))
    dim = archived.dim_song_earliest_release(songs(spark, [{"track_uri": "t:1"}]), rows, "2026-01-01")
    fact = archived.fact_song_weekly(archived.song_chart_positions(rows), dim).collect()
    assert [(r.weekly_streams, r.days_on_chart, r.best_rank) for r in fact] == [(200, 1, 3)]


def test_two_uris_of_one_song_add_up(spark):
    chart = [
        {"date": "2025-01-06", "rank": "2", "uri": "t:1", "streams": "100", "label": None},
        {"date": "2025-01-06", "rank": "9", "uri": "t:1b", "streams": "40", "label": "X"},
    ]
    d = daily(spark, chart, [{"track_uri": "t:1", "all_uris": "t:1|t:1b"}])
    w = facts.songs_weekly_rollup(d).collect()
    assert [(r.song_id, r.weekly_streams, r.best_rank, r.days_on_chart, r.label) for r in w] == [
        ("t:1", 140, 2, 1, "X")
    ]


def test_week_completeness(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    chart = [{"date": d.isoformat(), "rank": "1", "uri": "t:1"} for d in days]
    c = {r.week_start: r for r in facts.country_week_completeness(daily(spark, chart)).collect()}
    assert not c[dt.date(2024, 12, 30)].is_complete_week
    assert c[dt.date(2025, 1, 6)].is_complete_week
    assert c[dt.date(2025, 1, 6)].is_prev_week_complete is False


def test_growth_gain_and_breakout_flag(spark):
    def week_rows(monday, uri, streams, rank):
        return [{"date": (monday + dt.timedelta(days=i)).isoformat(), "rank": str(rank), "uri": uri,
                 "streams": str(streams // 7 if i else streams - 6 * (streams // 7))} for i in range(7)]

    m = dt.date(2025, 1, 6)
    chart = (week_rows(m, "t:a", 700, 5) + week_rows(m + dt.timedelta(7), "t:a", 1050, 5)
             + week_rows(m, "t:b", 700, 20) + week_rows(m + dt.timedelta(14), "t:b", 1050, 21)
             + week_rows(m + dt.timedelta(7), "t:b2", 70, 21) + week_rows(m + dt.timedelta(14), "t:b2", 70, 30))
    mart = {(r.song_id, r.week_start): r for r in facts.mart_songs_weekly(daily(spark, chart)).collect()}
    a = mart[("t:a", m + dt.timedelta(7))]
    assert (a.stream_gain_wow, a.stream_growth_pct_wow, a.was_outside_top_n_prev_week) == (350, 50.0, False)
    b = mart[("t:b", m + dt.timedelta(14))]
    assert (b.prev_week_streams, b.stream_gain_wow, b.stream_growth_pct_wow) == (None, 1050, None)
    assert b.was_outside_top_n_prev_week is True
    assert mart[("t:b2", m + dt.timedelta(14))].was_outside_top_n_prev_week is True
    assert a.is_prev_week_complete is True


def test_side_histories_removed(spark):
    chart = [
        {"date": "2025-03-01", "rank": "4", "uri": "a:1", "entry_date": "2021-01-01"},
        {"date": "2025-03-01", "rank": "8", "uri": "a:1", "entry_date": "2025-01-01"},
        {"date": "2025-03-02", "rank": "5", "uri": "a:1", "entry_date": "2025-01-01"},
        {"date": "2025-05-01", "rank": "6", "uri": "a:1", "entry_date": "2025-05-01"},
        {"date": "2025-03-01", "rank": "1", "uri": "a:2", "entry_date": "2024-01-01"},
        {"date": "2025-03-09", "rank": "1", "uri": "a:2", "entry_date": "2025-03-09"},
    ]
    staged = staging.staged_artist_chart(raw(spark, "charts_artists_daily", chart))
    kept = cleaning.daily_artist_chart(staged).collect()
    assert sorted((r.artist_uri, str(r.entry_date)) for r in kept) == [
        ("a:1", "2021-01-01"), ("a:2", "2024-01-01"), ("a:2", "2025-03-09")
    ]


def test_presence_points_and_average(spark):
    chart = [
        {"date": "2025-01-06", "rank": "1", "uri": "a:1"},
        {"date": "2025-01-07", "rank": "200", "uri": "a:1"},
    ]
    staged = staging.staged_artist_chart(raw(spark, "charts_artists_daily", chart))
    artists = staging.staged_artists(raw(spark, "artists", [{"artist_uri": "a:1", "artist_name": "N/A"}]))
    p = facts.mart_artist_country_weekly_presence(cleaning.daily_artist_chart(staged), artists).collect()
    assert [(r.presence_points, r.avg_rank, r.artist_name, r.chart_days) for r in p] == [(201, 100.5, "N/A", 2)]


def test_lifespan_release_and_exit(spark):
    chart = [
        {"date": "2025-02-03", "rank": "3", "uri": "t:1", "entry_date": "2025-02-03", "release_date": "2025-03-01"},
        {"date": "2025-02-10", "rank": "3", "uri": "t:1", "entry_date": "2025-02-03", "release_date": "2025-03-01"},
        {"date": "2025-02-11", "rank": "1", "uri": "t:9", "entry_date": "2025-02-11", "release_date": "2025-02-11"},
    ]
    life = {r.song_id: r for r in facts.mart_song_chart_lifespan(daily(spark, chart)).collect()}
    r = life["t:1"]
    assert (str(r.release_date), r.chart_days, r.days_release_to_entry, r.days_release_to_exit) == (
        "2025-02-03", 2, 0, 8
    )
    assert r.is_still_charting is False and life["t:9"].is_still_charting is True


def test_lifespan_medians(spark):
    rows = [("ee", 1, 1, 0, False), ("ee", 2, 2, 0, False), ("ee", 9, 9, 0, True)]
    life = spark.createDataFrame(
        rows, "country_code string, chart_days long, days_release_to_exit long, days_release_to_entry long, is_still_charting boolean"
    )
    countries = dimensions.dim_country(spark.createDataFrame(
        [("Made Up Land", "EE", "EEE", "233", "x", "", "", "", "", "", "")],
        "name string, alpha_2 string, alpha_3 string, numeric_code string, iso_3166_2 string, region string, sub_region string, intermediate_region string, region_code string, sub_region_code string, intermediate_region_code string",
    ))
    got = questions.chart_lifespan_by_country(life, countries).collect()
    assert [(r.country_name, r.songs, r.median_chart_days, r.avg_chart_days) for r in got] == [
        ("Made Up Land", 2, 1.5, 1.5)
    ]


def test_label_spellings_fold(spark):
    weekly = spark.createDataFrame(
        [("2025-01-06", "ee", "t:1", "Acme", 1), ("2025-01-06", "ee", "t:2", "Acme", 2),
         ("2025-02-03", "ee", "t:3", "ACME", 3)],
        "week_start string, country_code string, song_id string, label string, best_rank int",
    ).withColumn("week_start", F.col("week_start").cast("date"))
    got = questions.consistent_hit_labels(weekly).collect()
    assert [(r.label_name, r.hit_songs, r.months_with_new_hit, r.months_in_period) for r in got] == [
        ("Acme", 3, 2, 2)
    ]


@pytest.mark.parametrize(
    "weeks, expected",
    [([100, 400], 800.0), ([100, 20], 10.0), ([80], 80.0)],
)
def test_heat_score(spark, weeks, expected):
    rows = []
    for w, streams in enumerate(weeks):
        rows.append((dt.date(2026, 1, 5) + dt.timedelta(days=7 * w), "ee", "t:1", "x", 1, streams, True, True))
    positions = spark.createDataFrame(
        rows, "chart_date date, country_code string, track_uri string, label_name_norm string, rank int, streams long, is_top10 boolean, is_top20 boolean"
    )
    dim = spark.createDataFrame([("t:1", None, None, None, False)],
                                "track_uri string, track_name string, primary_artist_name string, release_date date, is_unknown_song boolean")
    fact = archived.fact_song_weekly(positions, dim).orderBy("week_date_key").collect()
    assert fact[-1].heat_score == expected


def test_artist_fact_points(spark):
    rows = [(dt.date(2026, 1, 5) + dt.timedelta(days=i), "ee", "a:1", 1, True) for i in range(7)]
    positions = spark.createDataFrame(rows, "chart_date date, country_code string, artist_uri string, rank int, is_top20 boolean")
    got = archived.fact_artist_weekly(positions).collect()
    assert [(r.rank_points, r.presence_score, r.days_top20) for r in got] == [(1400, 7.0, 7)]


def test_unmapped_uri_warning_limit(spark):
    chart = spark.createDataFrame([(f"t:{i}",) for i in range(101)], "track_uri string")
    empty_map = spark.createDataFrame([("t:x", "t:x")], "track_uri string, song_id string")
    assert quality.unmapped_chart_uris(chart, empty_map, limit=101).count() == 0
    got = quality.unmapped_chart_uris(chart, empty_map, limit=100).collect()
    assert [(r.unmapped_uris, r.severity) for r in got] == [(101, "warn")]


def test_stream_reconciliation_sees_a_missing_week(spark):
    chart = [{"date": "2025-01-06", "rank": "1", "uri": "t:1"}, {"date": "2025-01-13", "rank": "1", "uri": "t:1"}]
    d = daily(spark, chart)
    weekly = facts.mart_songs_weekly(d).filter(F.col("week_start") != F.lit("2025-01-13").cast("date"))
    got = quality.reconcile_song_streams(d, weekly).collect()
    assert [(str(r.week_start), r.daily_streams, r.fact_streams) for r in got] == [("2025-01-13", 100, None)]


def test_checks_fire_on_broken_keys(spark):
    catalogue = songs(spark, [{"track_uri": "t:1", "all_uris": "t:1|t:x"}, {"track_uri": "t:2", "all_uris": "t:2|t:x"}])
    uri_map = cleaning.song_uri_map(catalogue)
    dups = quality.grain_duplicates(uri_map, ["track_uri"], "song_uri_map").collect()
    assert [(r.key_value, r.occurrences) for r in dups] == [("t:x", 2)]
    fact = spark.createDataFrame([("t:1",), ("t:9",), (None,)], "song_id string")
    dim = spark.createDataFrame([("t:1",)], "song_id string")
    orphans = quality.orphan_keys(fact, "song_id", dim, "song_id", "f.song_id").collect()
    assert [(r.value, r.fact_rows) for r in orphans] == [("t:9", 1)]


def test_quality_checks_fire_on_broken_rows(spark):
    # Made-up chart rows with a stream conflict, an unknown status and a Sunday week start.
    chart = raw(spark, "charts_songs_daily", [
        {"date": "2025-01-06", "rank": "3", "uri": "t:1", "streams": "100"},
        {"date": "2025-01-06", "rank": "7", "uri": "t:1", "streams": "90"},
        {"date": "2025-01-07", "rank": "1", "uri": "t:2", "entry_status": "moved_up"},
        {"date": "2025-01-07", "rank": "2", "uri": "t:3", "entry_status": None},
    ])
    staged = staging.staged_song_chart(chart)
    conflicts = quality.duplicate_stream_conflicts(staged).collect()
    assert [(str(r.chart_date), r.track_uri) for r in conflicts] == [("2025-01-06", "t:1")]
    statuses = sorted((r.entry_status or "", r.row_count) for r in quality.entry_status_violations(staged, "songs").collect())
    assert statuses == [("", 1), ("moved_up", 1)]
    weekly = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 6),)], "week_start date")
    misaligned = quality.week_start_alignment(weekly, "m").collect()
    assert [(str(r.week_start), r.row_count) for r in misaligned] == [("2025-01-05", 1)]
    dim = spark.createDataFrame([("t:1", dt.date(1899, 12, 31)), ("t:2", dt.date(1900, 1, 1))], "track_uri string, release_date date")
    assert [r.track_uri for r in quality.release_date_floor_violations(dim).collect()] == ["t:1"]
