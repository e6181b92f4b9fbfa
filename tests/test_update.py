"""Updates of stored gold tables equal full builds, on small made-up charts."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chartmart.plans import update
from chartmart.sources import store
from chartmart.sources.raw import RawTables
from tests.test_rules import raw

SINCE = "2025-03-01 00:00:00"


def _days(first, n, **row):
    day = dt.date.fromisoformat(first)
    return [{"date": str(day + dt.timedelta(i)), "release_date": "2025-01-01", **row} for i in range(n)]


@pytest.fixture(scope="module")
def charts(spark):
    """Raw tables, of which rows with label or name 'late' landed after SINCE."""
    songs = [
        *_days("2025-01-06", 40, uri="t:1", rank="1"),
        *_days("2025-01-06", 40, uri="t:2", rank="2", country="fi"),
        *_days("2025-01-13", 7, uri="t:3", rank="3"),
        *_days("2025-01-20", 1, uri="t:3", rank="3", label="late"),  # a week long past
        *_days("2025-02-15", 3, uri="t:1", rank="2", label="late"),  # the market's last day moves on
        *_days("2025-02-15", 3, uri="t:new", rank="1", label="late", country=None),
        *_days("2025-01-08", 1, uri="t:2", rank="1", label="late", country="fi", release_date="2024-05-01"),  # no longer new
    ]
    artists = [
        *_days("2025-01-06", 40, uri="a:1", rank="1", entry_date="2025-01-06"),
        *_days("2025-01-06", 40, uri="a:1", rank="3", entry_date="2025-01-06", country="fi"),
        *_days("2025-01-06", 40, uri="a:2", rank="2", entry_date="2025-01-06"),
        # A second, older history takes the place of all that was stored of a:1 in 'ee'.
        *_days("2025-02-10", 2, uri="a:1", rank="9", entry_date="2024-12-01", artist_name="late"),
        *_days("2025-02-10", 2, uri="a:3", rank="4", entry_date="2025-02-10", artist_name="late"),
    ]

    def landed(df, mark):
        return df.withColumn("_loaded_at", F.when(F.col(mark) == "late", "2025-03-01").otherwise("2025-02-28").cast("timestamp"))

    country = spark.createDataFrame([("Estonia", "EE", "EST", "Europe", "")], "name string, alpha_2 string, alpha_3 string, region string, sub_region string")
    return RawTables(
        landed(raw(spark, "charts_songs_daily", songs), "label").cache(), landed(raw(spark, "charts_artists_daily", artists), "artist_name").cache(),
        raw(spark, "songs", [{"track_uri": "t:1"}]), raw(spark, "artists", [{"artist_uri": "a:1", "artist_name": "One"}]), country,
    )


def test_only_months_with_changes_are_written(spark, tmp_path):
    root, day = str(tmp_path), "day date"
    rows = lambda *r: spark.createDataFrame([(k, dt.date.fromisoformat(d), v) for k, d, v in r], f"k int, {day}, v int")
    table = rows((1, "2025-01-05", 1), (2, "2025-02-05", 1), (3, "2025-03-05", 1))
    store.publish(spark, root, {"t": table, "empty": table.limit(0)}, by_month={"t": "day", "empty": "day"})
    first = store.current_versions(spark, root).filter("table_name = 't'").first()["folders"]
    new = rows((2, "2025-03-06", 5))
    changes = table.filter("k = 2").select("k", F.struct("*").alias("old")).join(new.select("k", F.struct("*").alias("new")), "k").drop("k")
    store.publish_changes(spark, root, {"t": changes, "empty": changes.selectExpr("cast(null as struct<k:int,day:date,v:int>) old", "new")},
                          {"t": ["k"], "empty": ["k"]}, {"t": "day", "empty": "day"})
    second = store.current_versions(spark, root).filter("table_name = 't'").first()
    assert [f for f in second["folders"] if f in first] == [f for f in first if f.endswith("2025-01")]
    assert second["row_count"] == 3
    read = lambda t: sorted((r["k"], str(r["day"]), r["v"]) for r in store.read_published(spark, root, t).collect())
    assert read("t") == [(1, "2025-01-05", 1), (2, "2025-03-06", 5), (3, "2025-03-05", 1)]
    assert read("empty") == [(2, "2025-03-06", 5)]
