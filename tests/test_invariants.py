"""Invariants: results do not depend on the number of shuffle partitions, the
reconciliation checks hold on the built marts, and the lenient date rule
agrees with a plain Python statement of it on generated text."""

from __future__ import annotations

import datetime as dt
import random
import re

from chartmart import jobs
from chartmart.functions import lenient_date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_marts_do_not_depend_on_partition_count(spark, data_root):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                [_rows(getattr(jobs, q)(spark, data_dir)) for q in
                 ("build_songs_weekly_mart", "build_artist_presence_mart", "build_song_lifespan_mart")]
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_reconciliations_hold(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert jobs.reconcile_song_streams(spark, data_dir).count() == 0
    assert jobs.reconcile_artist_presence(spark, data_dir).count() == 0
    assert all(r.passed for r in jobs.reconcile_weekly_row_counts(spark, data_dir).collect())
    assert jobs.week_start_alignment(spark, data_dir).count() == 0
    assert jobs.orphan_keys(spark, data_dir).count() == 0


def python_lenient(text):
    if text is None or not re.fullmatch(r"[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}", text):
        return None
    if text.startswith("0000"):
        return None
    y, m, d = (int(p) for p in re.split("[-/]", text))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def generated_texts(n=3000, seed=7):
    """Date-like and random text: full dates with either separator (mixed
    too), out-of-range parts, year-only, year-month, and noise."""
    rng = random.Random(seed)
    out = [None]
    for _ in range(n):
        kind = rng.random()
        y, m, d = rng.randint(0, 2100), rng.randint(0, 13), rng.randint(0, 32)
        if kind < 0.6:
            s1, s2 = rng.choice("-/"), rng.choice("-/")
            mm = f"{m:02d}" if rng.random() < 0.8 else str(m)
            out.append(f"{y:04d}{s1}{mm}{s2}{d:02d}")
        elif kind < 0.7:
            out.append(f"{y:04d}")
        elif kind < 0.8:
            out.append(f"{y:04d}-{m:02d}")
        else:
            out.append("".join(rng.choice("0123456789-/ x") for _ in range(rng.randint(0, 12))))
    return out


def test_lenient_date_matches_python(spark):
    texts = generated_texts()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_date("t")).collect()]
    assert got == [python_lenient(t) for t in texts]


def test_approx_distinct_songs_bounds(spark):
    from pyspark.sql import functions as F

    from chartmart.operators import profiling

    # Market-weeks with 1 to 20 distinct songs, and one with 200000 (each song twice).
    small = spark.range(1, 21).select(
        F.lit("2025-01-06").cast("date").alias("week_start"),
        F.concat(F.lit("m"), F.col("id").cast("string")).alias("country_code"),
        F.col("id").alias("n"),
    ).select("week_start", "country_code", F.explode(F.sequence(F.lit(1), "n")).alias("k"))
    small = small.select("week_start", "country_code", F.concat(F.lit("t:"), F.col("k").cast("string")).alias("song_id"))
    big = spark.range(400000).select(
        F.lit("2025-01-06").cast("date").alias("week_start"),
        F.lit("big").alias("country_code"),
        F.concat(F.lit("t:"), (F.col("id") % 200000).cast("string")).alias("song_id"),
    )
    got = {r.country_code: r for r in profiling.approx_weekly_distinct_songs(small.unionByName(big)).collect()}
    for i in range(1, 21):
        assert got[f"m{i}"].distinct_songs == i
    assert abs(got["big"].distinct_songs - 200000) / 200000 < 0.05
    assert got["big"].chart_rows == 400000


def test_approx_lifespan_medians_near_the_middle_rank(spark, data_root):
    from pyspark.sql import functions as F

    data_dir = f"{data_root}/sf0.1"
    wh = jobs._main(spark, data_dir)
    finished = wh.mart_song_chart_lifespan.filter(~F.col("is_still_charting")).join(
        wh.dim_country.select("country_code", "country_name"), "country_code"
    ).toPandas()
    approx = {r.country_name: r for r in jobs.approx_lifespan_by_country(spark, data_dir).collect()}
    exact = {r.country_name: r for r in jobs.chart_lifespan_by_country(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for name, rows in finished.groupby("country_name"):
        n = len(rows)
        slack = max(1, int(0.01 * n))
        assert approx[name].songs == exact[name].songs == n
        assert approx[name].avg_chart_days == exact[name].avg_chart_days
        for col, values in (("median_chart_days", rows.chart_days),
                            ("median_days_release_to_exit", rows.days_release_to_exit),
                            ("median_days_release_to_entry", rows.days_release_to_entry)):
            ordered = sorted(values)
            v = getattr(approx[name], col)
            lo = sum(1 for x in ordered if x < v)
            hi = sum(1 for x in ordered if x <= v) - 1
            middle = (n - 1) / 2
            assert v in set(ordered) and lo - slack <= middle <= hi + slack


def test_warehouse_report_counts(spark, data_root):
    from chartmart.plans.reference_sql import main_sql
    from tests.conftest import duck_query

    clean = jobs.warehouse_test_report(spark, f"{data_root}/sf0.01").collect()
    assert len(clean) == 36 and all(r.failures == 0 for r in clean)
    odd_dir = f"{data_root}/odd"
    odd = {(r.table_name, r.check_name): r.failures for r in jobs.warehouse_test_report(spark, odd_dir).collect()}
    want = duck_query(odd_dir, main_sql(
        "SELECT (SELECT count(*) FROM staged_song_chart WHERE track_uri IS NULL) AS uri_nulls, "
        "(SELECT count(*) FROM (SELECT 1 FROM daily_song_chart GROUP BY chart_date, country_code, chart_rank "
        "HAVING count(*) > 1)) AS rank_dups, "
        "(SELECT count(*) FROM (SELECT 1 FROM staged_song_chart GROUP BY chart_date, country_code, track_uri "
        "HAVING count(*) > 1 AND count(DISTINCT streams) > 1)) AS conflicts"
    )).iloc[0]
    assert odd[("staged_song_chart", "not_null:track_uri")] == want.uri_nulls
    assert odd[("daily_song_chart", "unique:chart_date,country_code,chart_rank")] == want.rank_dups
    assert odd[("staged_song_chart", "duplicate_rows_have_equal_streams")] == want.conflicts
