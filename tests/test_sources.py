"""Loads, publication, refresh, streaming and alias components.

Chart rows and URIs built here are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from chartmart.operators import aliases, archived, cleaning, facts, staging
from chartmart.sources import loads, store
from chartmart.sources.raw import RAW_COLUMNS, read_table
from chartmart.streaming import charts
from tests.test_rules import raw


def scratch() -> str:
    return tempfile.mkdtemp(prefix="chartmart-test-")


def incoming(spark, extra_song=None):
    songs = [{"track_uri": "t:1"}, {"track_uri": "t:2"}] + ([extra_song] if extra_song else [])
    return {
        "charts_songs_daily": raw(spark, "charts_songs_daily", [
            {"date": "2024-12-30", "rank": "1", "uri": "t:old"},
            {"date": "2025-01-02", "rank": "1", "uri": "t:1"},
            {"date": "2025-01-03", "rank": "1", "uri": "t:2"},
        ]),
        "charts_artists_daily": raw(spark, "charts_artists_daily", [
            {"date": "2025-01-02", "rank": "1", "uri": "a:1"},
        ]),
        "songs": raw(spark, "songs", songs),
        "artists": raw(spark, "artists", [{"artist_uri": "a:1", "artist_name": "None"}]),
    }


def stored_rows(spark, root, table):
    df = loads.read_stored(spark, root, table)
    return sorted(tuple(r) for r in df.select(*RAW_COLUMNS[table]).collect())


def test_load_is_gated_windowed_and_repeatable(spark):
    root = scratch()
    gate = loads.load_raw_tables(spark, incoming(spark), root, "2025-01-01")
    assert gate.count() == 10 and gate.filter("failures > 0").count() == 0
    first = stored_rows(spark, root, "charts_songs_daily")
    assert [r[0] for r in first] == ["2025-01-02", "2025-01-03"]
    loads.load_raw_tables(spark, incoming(spark), root, "2025-01-01")
    assert stored_rows(spark, root, "charts_songs_daily") == first
    assert [r[0] for r in stored_rows(spark, root, "songs")] == ["t:1", "t:2"]


def test_failed_gate_writes_nothing(spark):
    root = scratch()
    loads.load_raw_tables(spark, incoming(spark), root, "2025-01-01")
    before = stored_rows(spark, root, "songs")
    gate = loads.load_raw_tables(spark, incoming(spark, {"track_uri": "t:1"}), root, "2025-01-01")
    failed = {(r.table_name, r.check_name): r.failures for r in gate.filter("failures > 0").collect()}
    assert failed == {("songs", "duplicate_keys"): 1}
    assert stored_rows(spark, root, "songs") == before


def test_publish_replaces_whole_tables(spark):
    root = scratch()
    store.publish(spark, root, {"t": spark.range(3)})
    counts = store.publish(spark, root, {"t": spark.range(5)}).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("t", 5)]
    assert store.read_published(spark, root, "t").count() == 5


def test_refresh_replaces_only_recent_days(spark):
    target = f"{scratch()}/positions"
    old = spark.createDataFrame(
        [("2025-01-01", "x", 1), ("2025-01-09", "x", 2), ("2025-01-10", "x", 3)], "d string, uri string, v int"
    ).withColumn("chart_date", F.col("d").cast("date")).drop("d")
    store.replace_from(old, target, "chart_date")
    fresh = spark.createDataFrame(
        [("2025-01-01", "x", 99), ("2025-01-09", "x", 20), ("2025-01-09", "late", 21), ("2025-01-10", "x", 30)],
        "d string, uri string, v int",
    ).withColumn("chart_date", F.col("d").cast("date")).drop("d")
    got = loads.refresh_recent_days(spark, fresh, target)
    rows = sorted((str(r.chart_date), r.uri, r.v) for r in got.collect())
    assert rows == [("2025-01-01", "x", 1), ("2025-01-09", "late", 21), ("2025-01-09", "x", 20), ("2025-01-10", "x", 30)]
    again = loads.refresh_recent_days(spark, fresh, target)
    assert sorted((str(r.chart_date), r.uri, r.v) for r in again.collect()) == rows
    without = loads.refresh_recent_days(spark, fresh.filter("uri != 'x'"), target)
    assert sorted((str(r.chart_date), r.uri, r.v) for r in without.collect()) == [rows[0], rows[1]]


def test_a_load_drops_days_that_vanished_and_keeps_older_ones(spark):
    root = scratch()
    loads.load_raw_tables(spark, incoming(spark), root, "2024-01-01")
    later = incoming(spark)
    later["charts_songs_daily"] = later["charts_songs_daily"].filter("date = '2025-01-03'")
    loads.load_raw_tables(spark, later, root, "2025-01-01")
    assert [r[0] for r in stored_rows(spark, root, "charts_songs_daily")] == ["2024-12-30", "2025-01-03"]


def test_an_empty_catalogue_stops_the_load(spark):
    root = scratch()
    loads.load_raw_tables(spark, incoming(spark), root, "2025-01-01")
    empty = incoming(spark)
    empty["songs"] = empty["songs"].limit(0)
    with pytest.raises(loads.GateFailed):
        loads.load_raw_tables(spark, empty, root, "2025-01-01")
    assert [r[0] for r in stored_rows(spark, root, "songs")] == ["t:1", "t:2"]


def test_a_build_id_used_again_leaves_readers_their_files(spark):
    root = scratch()
    store.publish(spark, root, {"t": spark.range(3)}, "nightly")
    reading = store.read_published(spark, root, "t")
    store.publish(spark, root, {"t": spark.range(5)}, "nightly")
    assert (reading.count(), store.read_published(spark, root, "t").count()) == (3, 5)


def brute_force_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_alias_components_match_brute_force(spark):
    catalogue = [
        ("t:a", "t:a|t:b"), ("t:c", "t:c|t:b|"), ("t:d", None), ("t:e", "t:f|t:g"), ("t:h", "t:g"),
    ]
    songs = spark.createDataFrame(catalogue, "track_uri string, all_uris string")
    chart = spark.createDataFrame([("t:z",), ("t:a",), (None,)], "uri string")
    got = {r.uri: r for r in aliases.song_alias_components(songs, chart).collect()}
    edges = [(m, i) for m, lst in catalogue if lst for i in lst.split("|") if i and i != m]
    nodes = {m for m, _ in catalogue} | {i for _, lst in catalogue if lst for i in lst.split("|") if i} | {"t:z"}
    want = brute_force_components(edges, nodes)
    assert {u: r.component for u, r in got.items()} == want
    assert (got["t:b"].component_size, got["t:b"].main_uris) == (3, 2)
    assert (got["t:z"].component_size, got["t:z"].main_uris) == (1, 0)


def _landing(spark, data_dir, landing, cond=None):
    rows = read_table(spark, data_dir, "charts_songs_daily").withColumn("landed_on", F.to_date("_loaded_at"))
    (rows if cond is None else rows.filter(cond)).repartition("landed_on").write.mode("append").partitionBy("landed_on").parquet(landing)


def test_stream_ingest_restarts_without_loss(spark, data_root):
    data_dir, root = f"{data_root}/sf0.001", scratch()
    early = F.col("landed_on") < F.lit("2025-06-01").cast("date")
    _landing(spark, data_dir, f"{root}/landing", early)
    files = f"{root}/landing/landed_on=*"
    # The job stops after what has landed so far; more files land; it restarts
    # from its checkpoint and must neither lose nor repeat rows.
    charts.ingest_chart_days(charts.read_landing(spark, files, 20), f"{root}/t", f"{root}/c").awaitTermination()
    _landing(spark, data_dir, f"{root}/landing", ~early)
    charts.ingest_chart_days(charts.read_landing(spark, files, 50), f"{root}/t", f"{root}/c").awaitTermination()
    cols = RAW_COLUMNS["charts_songs_daily"] + ["_loaded_at"]
    got = charts.read_ingested(spark, f"{root}/t").select(*cols)
    want = read_table(spark, data_dir, "charts_songs_daily").select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_weekly_totals_equal_batch(spark, data_root):
    data_dir, root = f"{data_root}/sf0.001", scratch()
    _landing(spark, data_dir, f"{root}/landing")
    uri_map = cleaning.song_uri_map(staging.staged_songs(read_table(spark, data_dir, "songs")))
    stream = charts.read_landing(spark, f"{root}/landing/landed_on=*", 40)
    charts.weekly_song_streams(stream, uri_map, f"{root}/state", f"{root}/ckpt").awaitTermination()
    got = charts.read_weekly_song_streams(spark, f"{root}/state")
    daily = cleaning.daily_song_chart(
        staging.staged_song_chart(read_table(spark, data_dir, "charts_songs_daily")), uri_map
    )
    want = facts.songs_weekly_rollup(daily).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_micro_batches_do_not_broadcast_the_song_map(spark, tmp_path, capsys):
    uri_map = spark.createDataFrame([("t:1", "song")], "track_uri string, song_id string")
    raw(spark, "charts_songs_daily", [{"date": "2025-01-06", "rank": "1", "uri": "t:1", "streams": "5"}]).write.parquet(f"{tmp_path}/landing")
    stream = charts.read_landing(spark, f"{tmp_path}/landing", 100)
    query = charts.weekly_song_streams(stream, uri_map, f"{tmp_path}/state", f"{tmp_path}/progress")
    query.awaitTermination()
    assert charts.read_weekly_song_streams(spark, f"{tmp_path}/state").first()["song_id"] == "song"
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize("stop_at", ["_weekly", "_list_version"])
def test_a_stop_while_weeks_are_replaced_loses_nothing(spark, tmp_path, monkeypatch, stop_at):
    rows = [{"date": f"2025-01-0{d}", "rank": str(d), "uri": "t:1", "streams": str(10**d)} for d in (6, 7, 8)]
    uri_map = spark.createDataFrame([], "track_uri string, song_id string")

    def land(row):
        raw(spark, "charts_songs_daily", [row]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")

    def run():
        stream = charts.read_landing(spark, f"{tmp_path}/landing")
        charts.weekly_song_streams(stream, uri_map, f"{tmp_path}/state", f"{tmp_path}/progress").awaitTermination()

    def totals():
        return [(r["weekly_streams"], r["best_rank"]) for r in charts.read_weekly_song_streams(spark, f"{tmp_path}/state").collect()]

    land(rows[0])
    run()
    land(rows[1])
    with monkeypatch.context() as broken:
        broken.setattr(charts, stop_at, lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run()
    assert totals() == [(10**6, 6)]
    land(rows[2])
    run()
    assert totals() == [(10**6 + 10**7 + 10**8, 6)]


def test_a_long_alias_chain_is_one_component(spark):
    songs = spark.createDataFrame([(f"t:{i:03}", f"t:{i:03}|t:{i + 1:03}") for i in range(300)], "track_uri string, all_uris string")
    chart = spark.createDataFrame([("t:999",)], "uri string")
    found = aliases.song_alias_components(songs, chart).groupBy("component").count().collect()
    assert {(r["component"], r["count"]) for r in found} == {("t:000", 301), ("t:999", 1)}


def test_an_unparsable_chart_date_fails_the_job(spark):
    raw = spark.createDataFrame([("12/31/2025",)], "date string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        staging._window(raw, "2025-01-01").collect()


def test_a_uri_listed_under_two_songs_gives_one_row(spark):
    chart = spark.createDataFrame([("t:1", "x")], "track_uri string, label string")
    listed = spark.createDataFrame([("t:1", "t:9"), ("t:1", "t:5"), ("t:1", "t:5")], "track_uri string, song_id string")
    assert [r["track_uri"] for r in archived.canonical_song_rows(chart, listed).collect()] == ["t:5"]


def test_readers_get_the_latest_publication(spark, tmp_path):
    for build, value in (("nightly-b", 1), ("nightly-a", 2)):
        store.publish(spark, str(tmp_path), {"t": spark.range(value, value + 1)}, build)
    assert store.read_published(spark, str(tmp_path), "t").first()[0] == 2
