"""Declared tests of the main warehouse, run over its built layers.

The declarations mirror what each layer promises: required columns, the
grain every model is unique on, the foreign keys of the facts, and two
assumptions about the source (duplicate positions agree on streams; almost
every charted URI is in the catalogue).
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.operators import quality
from chartmart.plans.warehouse import MainWarehouse

# Required (not-NULL) columns per layer.
NOT_NULL = {
    "staged_song_chart": ["chart_date", "country_code", "chart_rank", "track_uri"],
    "staged_artist_chart": ["chart_date", "country_code", "chart_rank", "artist_uri", "entry_date"],
    "staged_songs": ["track_uri"],
    "staged_artists": ["artist_uri"],
    "song_uri_map": ["track_uri", "song_id"],
    "daily_song_chart": ["song_id"],
    "build_dim_song": ["song_id"],
    "build_dim_artist": ["artist_uri"],
    "build_dim_country": ["country_code"],
}

# Grains each layer is unique on.
GRAINS = [
    ("song_uri_map", ["track_uri"]),
    ("daily_song_chart", ["chart_date", "country_code", "track_uri"]),
    ("daily_song_chart", ["chart_date", "country_code", "chart_rank"]),
    ("daily_artist_chart", ["chart_date", "country_code", "artist_uri"]),
    ("daily_artist_chart", ["chart_date", "country_code", "chart_rank"]),
    ("build_songs_weekly_mart", ["week_start", "country_code", "song_id"]),
    ("build_artist_presence_mart", ["week_start", "country_code", "artist_uri"]),
    ("build_song_lifespan_mart", ["song_id", "country_code"]),
    ("build_dim_song", ["song_id"]),
    ("build_dim_artist", ["artist_uri"]),
    ("build_dim_country", ["country_code"]),
]

# Foreign keys of the gold facts: (fact, column, dimension, key).
RELATIONSHIPS = [
    ("build_songs_weekly_mart", "song_id", "build_dim_song", "song_id"),
    ("build_songs_weekly_mart", "country_code", "build_dim_country", "country_code"),
    ("build_artist_presence_mart", "artist_uri", "build_dim_artist", "artist_uri"),
    ("build_artist_presence_mart", "country_code", "build_dim_country", "country_code"),
    ("build_song_lifespan_mart", "song_id", "build_dim_song", "song_id"),
    ("build_song_lifespan_mart", "country_code", "build_dim_country", "country_code"),
]


def layers(wh: MainWarehouse) -> dict[str, DataFrame]:
    """The warehouse's layers under the names the declarations use."""
    return {
        "staged_song_chart": wh.staged_song_chart,
        "staged_artist_chart": wh.staged_artist_chart,
        "staged_songs": wh.staged_songs,
        "staged_artists": wh.staged_artists,
        "song_uri_map": wh.song_uri_map,
        "daily_song_chart": wh.daily_song_chart,
        "daily_artist_chart": wh.daily_artist_chart,
        "build_songs_weekly_mart": wh.mart_songs_weekly,
        "build_artist_presence_mart": wh.mart_artist_country_weekly_presence,
        "build_song_lifespan_mart": wh.mart_song_chart_lifespan,
        "build_dim_song": wh.dim_song,
        "build_dim_artist": wh.dim_artist,
        "build_dim_country": wh.dim_country,
    }


def grain_duplicates(wh: MainWarehouse) -> DataFrame:
    """Every key value occurring more than once in a declared grain."""
    named = layers(wh)
    parts = [quality.grain_duplicates(named[model], grain, model) for model, grain in GRAINS]
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(wh: MainWarehouse) -> DataFrame:
    """Every fact foreign key without a row in its dimension."""
    named = layers(wh)
    parts = [
        quality.orphan_keys(named[fact], column, named[dim], key, f"{fact}.{column}")
        for fact, column, dim, key in RELATIONSHIPS
    ]
    return reduce(DataFrame.unionByName, parts)


def warehouse_test_report(wh: MainWarehouse, unmapped_limit: int = 100) -> DataFrame:
    """One report row per declared test: (table_name, check_name, severity,
    failures).  Failures count violating rows, or groups for grains.

    The tests share the warehouse's layers, so those are persisted while the
    report is computed; the report itself is one row per test and is
    materialised before the layers are released."""
    # Every layer feeds several tests (not-null, grain and relationship).
    shared = list(layers(wh).values())
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = _test_report(wh, unmapped_limit)
        rows = report.collect()
    finally:
        for df in shared:
            df.unpersist()
    return report.sparkSession.createDataFrame(rows, report.schema)


def _test_report(wh: MainWarehouse, unmapped_limit: int) -> DataFrame:
    named = layers(wh)
    # All required columns of a layer are counted in one pass over it.
    not_null = [
        quality.gate_report(
            model,
            named[model].agg(
                *[F.count_if(F.col(c).isNull()).cast("long").alias(f"not_null:{c}") for c in columns]
            ),
        )
        for model, columns in NOT_NULL.items()
    ]
    checks = []
    for model, grain in GRAINS:
        checks.append(
            (model, "unique:" + ",".join(grain), "error", quality.grain_duplicates(named[model], grain, model))
        )
    for fact, column, dim, key in RELATIONSHIPS:
        checks.append(
            (fact, f"relationships:{column}->{dim}.{key}", "error",
             quality.orphan_keys(named[fact], column, named[dim], key, f"{fact}.{column}"))
        )
    checks.append(
        ("staged_song_chart", "duplicate_rows_have_equal_streams", "error",
         quality.duplicate_stream_conflicts(wh.staged_song_chart))
    )
    report = quality.check_counts(checks)
    unmapped = (
        wh.staged_song_chart.select("track_uri").filter(F.col("track_uri").isNotNull()).distinct()
        .join(wh.song_uri_map.select("track_uri"), "track_uri", "left_anti")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .select(
            F.lit("staged_song_chart").alias("table_name"),
            F.lit("chart_uris_are_mapped").alias("check_name"),
            F.lit("warn").alias("severity"),
            F.when(F.col("n") > unmapped_limit, F.col("n")).otherwise(F.lit(0)).cast("long").alias("failures"),
        )
    )
    return reduce(DataFrame.unionByName, not_null).unionByName(report).unionByName(unmapped)


def _grain_sql(model: str, grain: list[str]) -> str:
    key = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in grain)
    cols = ", ".join(grain)
    return (
        f"SELECT '{model}' AS model, '{','.join(grain)}' AS grain, {key} AS key_value, "
        f"count(*) AS occurrences FROM {REFERENCE_MODEL_NAMES[model]} GROUP BY {cols} HAVING count(*) > 1"
    )


def _orphan_sql(fact: str, column: str, dim: str, key: str) -> str:
    return (
        f"SELECT '{fact}.{column}' AS relationship, CAST(f.{column} AS VARCHAR) AS value, count(*) AS fact_rows "
        f"FROM {REFERENCE_MODEL_NAMES[fact]} f WHERE f.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {REFERENCE_MODEL_NAMES[dim]} d WHERE d.{key} = f.{column}) GROUP BY f.{column}"
    )


# Names of the layers among the reference SQL models.
REFERENCE_MODEL_NAMES = {
    "song_uri_map": "song_uri_map",
    "daily_song_chart": "daily_song_chart",
    "daily_artist_chart": "daily_artist_chart",
    "build_songs_weekly_mart": "mart_songs_weekly",
    "build_artist_presence_mart": "mart_artist_country_weekly_presence",
    "build_song_lifespan_mart": "mart_song_chart_lifespan",
    "build_dim_song": "dim_song",
    "build_dim_artist": "dim_artist",
    "build_dim_country": "dim_country",
}

# Reference SQL (DuckDB) of the declared grain and relationship tests.
GRAIN_DUPLICATES_SQL = "\nUNION ALL\n".join(_grain_sql(m, g) for m, g in GRAINS)
ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in RELATIONSHIPS)
