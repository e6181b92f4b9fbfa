"""Restated weeks, names, credits, links, lead times, forecasts and business answers on small
rows with answers worked out by hand.

All chart rows, names and URIs here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartmart.operators import cleaning, credits, facts, staging
from chartmart.plans import outlook, questions
from chartmart.sources import store
from tests.test_rules import raw, songs

D = dt.date.fromisoformat


def landed(df, **times):
    """Raw rows with a landing time for each date given as d20250106='2025-01-07 10:00'."""
    moment = F.lit("2025-01-07 00:00:00")
    for day, at in times.items():
        moment = F.when(F.replace("date", F.lit("-"), F.lit("")) == day[1:], at).otherwise(moment)
    return df.withColumn("_loaded_at", moment.cast("timestamp"))


def test_a_position_counts_once_for_each_credited_artist(spark):
    chart = staging.staged_song_chart(raw(spark, "charts_songs_daily", [
        {"date": "2025-01-06", "rank": "3", "uri": "t:both", "streams": "100", "artist_uris": "a:1"},
        {"date": "2025-01-07", "rank": "2", "uri": "t:both", "streams": "10", "artist_uris": "a:1|a:3"},
        {"date": "2025-01-07", "rank": "9", "uri": "t:own", "streams": "5", "artist_uris": "a:1||"},
        {"date": "2025-01-07", "rank": "8", "uri": "t:none", "streams": "5", "artist_uris": None},
    ]))
    # One URI is listed under two songs; a:1 is credited for both, a:2 for one.
    catalogue = songs(spark, [
        {"track_uri": "s:1", "all_uris": "s:1|t:both", "artist_uris": "a:1"},
        {"track_uri": "s:2", "all_uris": "s:2|t:both", "artist_uris": "a:2|a:1"},
    ])
    uri_map = cleaning.song_uri_map(catalogue)
    names = spark.createDataFrame([("a:1", "One")], "artist_uri string, artist_name string")
    credited = credits.song_credits(chart, catalogue, uri_map)
    got = credits.artist_weekly_streams(cleaning.daily_song_chart(chart, uri_map), credited, names)
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        ("a:1", "One", 115, 3, 2), ("a:2", None, 110, 1, 2), ("a:3", None, 110, 2, 2),
    ]


def test_only_a_single_match_links_a_song(spark):
    row = lambda uri, name, artists, **more: {"date": "2025-01-06", "rank": "1", "uri": uri, "track_name": name, "artist_uris": artists} | more
    chart = staging.staged_song_chart(raw(spark, "charts_songs_daily", [
        row("t:lost", " The  Song", "a:1|a:9"),
        row("t:lost", "The Song", "a:1", country="global", streams="900"),
        row("t:lost", "The Song", "a:1", date="2025-01-07", country=None),
        row("t:twice", "Same", "a:1"),
        row("t:accent", "Thé Song", "a:1"),
        row("t:blank", " ", "a:1", country="global"),
        row("t:known", "The Song", "a:1"),
    ]))
    catalogue = songs(spark, [
        {"track_uri": "t:known", "track_name": "the song", "artist_uris": "a:1"},
        {"track_uri": "s:1", "track_name": "SAME", "artist_uris": "a:1|a:2"},
        {"track_uri": "s:2", "track_name": "same ", "artist_uris": "a:1"},
        {"track_uri": "s:3", "track_name": " ", "artist_uris": "a:1"},
    ])
    got = credits.link_unmapped_songs(chart, catalogue, cleaning.song_uri_map(catalogue)).collect()
    assert sorted(map(tuple, got)) == [
        ("t:accent", 0, None, 1, 100),
        ("t:blank", 0, None, 1, None),
        ("t:lost", 1, "t:known", 2, 200),
        ("t:twice", 2, None, 1, 100),
    ]


def test_lead_times_between_markets(spark):
    days = {"s:1": {"aa": 1, "bb": 3, "cc": 3}, "s:2": {"aa": 5, "bb": 4}, "s:3": {"aa": 2, "bb": 9}, "s:4": {"aa": 2, "bb": 2}, "s:5": {"dd": 1}}
    rows = [(s, m, dt.date(2025, 1, d)) for s, markets in days.items() for m, d in markets.items()] + [("s:1", None, D("2025-01-01"))]
    lifespan = spark.createDataFrame(rows, "song_id string, country_code string, first_chart_date date")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in outlook.market_lead_lag(lifespan).collect()} == {
        ("aa", "bb"): (4, 2, 1.0), ("bb", "aa"): (4, 1, -1.0),
        ("aa", "cc"): (1, 1, 2.0), ("cc", "aa"): (1, 0, -2.0),
        ("bb", "cc"): (1, 0, 0.0), ("cc", "bb"): (1, 0, 0.0),
    }


@pytest.fixture(scope="module")
def weekly(spark):
    """Twelve complete weeks in which songs halve every week; one leaves after the tenth."""
    rows = []
    for week in range(12):
        monday = D("2025-01-06") + dt.timedelta(7 * week)
        for song in range(4):
            if song < 3 or week < 10:
                rows.append((monday, "ee", f"s:{song}", 2 ** (20 - week) * (song + 1), song + 1, 7, True, week > 0,
                             2 ** (21 - week) * (song + 1) if week else None))
    schema = ("week_start date, country_code string, song_id string, weekly_streams long, best_rank int, days_on_chart long, "
              "is_complete_week boolean, is_prev_week_complete boolean, prev_week_streams long")
    return spark.createDataFrame(rows, schema)


def test_forecasts_learn_from_the_weeks_before(weekly):
    got = {(str(r["week_start"]), r["song_id"]): r for r in outlook.forecast_weekly_streams(weekly).collect()}
    # Eight backtest weeks of four songs (three in the last), and the coming week of three.
    assert len(got) == 8 * 4 - 1 + 3
    left = got["2025-03-17", "s:3"]
    assert (left["last_week_streams"], left["actual_streams"], left["forecast_streams"]) == (2**11 * 4, 0, 2**10 * 4)
    coming = got["2025-03-31", "s:0"]
    assert (coming["is_backtest"], coming["actual_streams"], coming["forecast_streams"]) == (False, None, 2**8)


def test_forecasts_never_see_their_week(weekly):
    changed = F.when(F.col("week_start") >= "2025-03-10", F.col("weekly_streams") * 50 + 7).otherwise(F.col("weekly_streams"))
    forecasts = lambda df: {
        tuple(r) for r in outlook.forecast_weekly_streams(df).filter("week_start <= '2025-03-10'")
        .select("week_start", "song_id", "forecast_streams").collect()
    }
    assert forecasts(weekly) == forecasts(weekly.withColumn("weekly_streams", changed))


def test_marts_keep_rows_without_a_country(spark):
    staged = staging.staged_song_chart(raw(spark, "charts_songs_daily", [
        {"date": "2025-01-06", "rank": "1", "uri": "t:1", "country": c, "release_date": "2025-01-01"} for c in (None, "ee")
    ]))
    daily = cleaning.daily_song_chart(staged, spark.createDataFrame([], "track_uri string, song_id string"))
    for mart in (facts.mart_songs_weekly(daily), facts.mart_song_chart_lifespan(daily)):
        assert {r["country_code"] for r in mart.collect()} == {None, "ee"}


@pytest.mark.parametrize("text", ["12/31/2025", "1/5/2025", "20.03.2025", "2/5/2025", "2025-13-01"])
def test_odd_dates_are_not_passed_over_as_old(spark, text):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        staging._window(spark.createDataFrame([(text,)], "date string"), "2025-01-01").collect()


def test_a_build_is_read_as_one(spark, tmp_path):
    root = str(tmp_path)
    store.publish(spark, root, {"a": spark.range(1), "b": spark.range(1)}, "nightly")
    reading = store.read_build(spark, root, ["a", "b"])
    store.publish(spark, root, {"a": spark.range(5)}, "nightly")  # a build that lacks a table
    assert {t: df.count() for t, df in store.read_build(spark, root, ["a", "b"]).items()} == {"a": 1, "b": 1}
    store.publish(spark, root, {"a": spark.range(2), "b": spark.range(2)}, "nightly")
    assert {t: df.count() for t, df in reading.items()} == {"a": 1, "b": 1}
    assert {t: df.count() for t, df in store.read_build(spark, root, ["a", "b"]).items()} == {"a": 2, "b": 2}
    with pytest.raises(FileNotFoundError):
        store.read_build(spark, root, ["a", "c"])


def test_business_answers_are_numbered(spark, weekly):
    named = weekly.withColumns({"label": F.concat(F.lit("Label "), "song_id"), "was_outside_top_n_prev_week": F.lit(True),
                                "stream_gain_wow": F.col("weekly_streams"), "stream_growth_pct_wow": F.lit(1.0),
                                "prev_week_best_rank": F.lit(30), "track_name": F.lit("x"), "artist_names": F.lit("x")})
    gold = {
        "mart_songs_weekly": named,
        "mart_artist_country_weekly_presence": spark.createDataFrame(
            [("ee", "a:1", 7, 1, 7, 100), ("fi", "a:1", 7, 1, 7, 300), ("fi", "a:2", 7, 1, 7, 350)],
            "country_code string, artist_uri string, chart_days long, best_rank int, rank_sum long, presence_points long"),
        "mart_song_chart_lifespan": spark.createDataFrame(
            [("ee", 4, 1, 1, False), ("ee", 7, 1, 1, False), ("fi", 9, 1, 1, True)],
            "country_code string, chart_days long, days_release_to_exit long, days_release_to_entry long, is_still_charting boolean"),
        "dim_song": spark.createDataFrame([(f"s:{i}", f"Song {i}", "x") for i in range(4)], "song_id string, track_name string, artist_names string"),
        "dim_artist": spark.createDataFrame([("a:1", "One"), ("a:2", "Two")], "artist_uri string, artist_name string"),
        "dim_country": spark.createDataFrame([("ee", "Estonia"), ("fi", "Finland")], "country_code string, country_name string"),
    }
    got = sorted(map(tuple, questions.answer_business_questions(gold).collect()))
    assert got == [
        ("q1", 1, "One", "Finland", 300.0), ("q1", 2, "One", "Estonia", 100.0),
        *[("q2", i, f"Song {3 - i}", None, 2.0**9 * (4 - i)) for i in (1, 2, 3)],
        *[("q3", i, f"Label s:{i - 1}", None, 1.0) for i in (1, 2, 3, 4)],
        *[("q4", i, f"Song {3 - i}", "Estonia", 2.0**9 * (4 - i)) for i in (1, 2, 3)],
        ("q5", 1, None, "Estonia", 5.5),
    ]
