"""Lost positions, the network of joint songs and coming entries, on small rows with answers worked
out by hand or solved directly.

All chart rows, names and URIs here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from chartmart.operators import network
from chartmart.plans import outlook
from tests.test_rules import raw

D = dt.date.fromisoformat


def test_centrality_solves_its_equation(spark):
    rng = np.random.default_rng(7)
    songs = {f"s:{i}": {f"a:{int(40 * x * x)}" for x in rng.random(rng.integers(1, 5))} for i in range(80)}
    songs["s:pair"] = {"a:x", "a:y"}  # apart from all others
    charted = [s for s in songs if s != "s:3"]
    credits = spark.createDataFrame([(s, a) for s in songs for a in songs[s]], "song_id string, artist_uri string")
    names = spark.createDataFrame([("a:x", "Ex")], "artist_uri string, artist_name string")
    got = {r["artist_uri"]: r for r in network.collaboration_network(
        credits, spark.createDataFrame([(s,) for s in [*charted, *charted, None]], "song_id string"), names).collect()}

    nodes = sorted({a for s in charted if len(songs[s]) > 1 for a in songs[s]})
    weight = np.zeros((len(nodes), len(nodes)))
    for s in charted:
        for a, b in combinations(sorted(songs[s]), 2):
            i, j = nodes.index(a), nodes.index(b)
            weight[i, j] = weight[j, i] = weight[i, j] + 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weight / weight.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    assert sorted(got) == nodes
    assert np.allclose([got[a]["centrality"] for a in nodes], exact, rtol=0.005)
    assert [got[a]["collaborators"] for a in nodes] == (weight > 0).sum(1).tolist()
    assert [got[a]["joint_songs"] for a in nodes] == [sum(a in songs[s] and len(songs[s]) > 1 for s in charted) for a in nodes]
    assert (got["a:x"]["artist_name"], got["a:y"]["artist_name"]) == ("Ex", None)


def test_nobody_shares_a_song(spark):
    credits = spark.createDataFrame([("s:1", "a:1")], "song_id string, artist_uri string")
    names = spark.createDataFrame([], "artist_uri string, artist_name string")
    assert network.collaboration_network(credits, credits.select("song_id"), names).collect() == []


def _plays(spark, rows):
    days = [(s, c, D(first) + dt.timedelta(i), 100) for s, c, first, n in rows for i in range(n)]
    return spark.createDataFrame(days, "song_id string, country_code string, chart_date date, streams long")


def test_new_songs_are_likelier_to_enter_than_old_ones(spark):
    start = D("2025-01-01")
    rows = [("s:old", "fi", "2025-01-01", 200), ("s:home", "ee", "2025-01-01", 200), ("s:none", None, "2025-07-19", 1)]
    for week in range(28):  # every week a new song in 'fi', which enters 'ee' ten days later
        day = start + dt.timedelta(7 * week + 8)
        rows += [(f"s:{week:02}", "fi", str(day), 5), (f"s:{week:02}", "ee", str(day + dt.timedelta(10)), 3)]
    daily = _plays(spark, [r for r in rows if D(r[2]) + dt.timedelta(r[3]) <= start + dt.timedelta(200)])
    got = outlook.next_market_entries(daily, top=1)
    ee = {r["as_of"]: r for r in got.filter("country_code = 'ee'").collect()}
    latest = start + dt.timedelta(200)
    assert not ee[latest]["is_backtest"] and ee[latest]["entered"] is None
    assert ee[latest]["song_id"] != "s:old"
    late = [r for day, r in ee.items() if r["is_backtest"] and day > start + dt.timedelta(80)]
    assert late and all(r["entered"] for r in late)

    # What happens from a date on doesn't change its choice.
    cut = latest - dt.timedelta(56)
    again = outlook.next_market_entries(daily.filter(f"chart_date < date '{cut}'"), top=3).filter(f"as_of = date '{cut}'")
    whole = outlook.next_market_entries(daily, top=3).filter(f"as_of = date '{cut}'")
    columns = ["country_code", "likelihood_rank", "song_id"]
    assert sorted(map(tuple, again.select(columns).collect())) == sorted(map(tuple, whole.select(columns).collect()))
