"""Loading raw tables into the store, and incremental refresh of recent days.

Loads validate before they write: the gate checks run on the incoming rows,
and a failed gate leaves every stored table as it was.  A chart load takes the
place of all stored days from its start on and never touches older days;
catalogue snapshots are replaced whole.  Readers see a table's old content until
the new one is complete.  Every written row is stamped with ``_loaded_at``.  A
rerun with the same input gives the same rows.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.operators import quality
from chartmart.sources.raw import (
    CHART_TABLES,
    LOADED_AT,
    RAW_COLUMNS,
    SNAPSHOT_TABLES,
    read_raw_csv,
)
from chartmart.sources.store import (
    compact,
    current_files,
    list_piece,
    read_current,
    read_piece,
    replace_from,
    write_piece,
)


class GateFailed(RuntimeError):
    """Raised when a load's gate checks find errors; nothing was written."""


def as_raw_text(df: DataFrame, table: str) -> DataFrame:
    """The table's columns, chosen by name, as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


def load_gate(incoming: dict[str, DataFrame], start_date: str) -> DataFrame:
    """The ten gate rows of a load: four per chart over its window, and the
    duplicate-key count of each snapshot."""
    parts = [
        quality.gate_report(t, quality.chart_gate(incoming[t], start_date)) for t in CHART_TABLES
    ] + [
        quality.gate_report(t, quality.duplicate_keys(incoming[t], key))
        for t, key in SNAPSHOT_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_stored(spark: SparkSession, store_root: str, table: str) -> DataFrame:
    """The current content of a stored raw table, as text with ``_loaded_at``."""
    stored = read_current(spark, f"{store_root}/{table}", "date" if table in CHART_TABLES else None)
    if stored is None:
        raise FileNotFoundError(f"table {table!r} has not been loaded under {store_root}")
    return stored


def load_raw_tables(
    spark: SparkSession,
    incoming: dict[str, DataFrame],
    store_root: str,
    start_date: str = "2025-01-01",
    raise_on_failure: bool = False,
) -> DataFrame:
    """Gate, then load the four raw tables into ``store_root``.

    ``incoming`` maps table names to DataFrames holding at least the table's
    columns (extra columns are ignored; values are read as text).  Returns the
    gate rows ``(table_name, check_name, severity, failures)``.  When any gate
    row fails nothing is written (and ``GateFailed`` is raised if asked).  An
    empty catalogue always raises ``GateFailed``: it would replace the stored one.
    """
    text = {t: as_raw_text(incoming[t], t) for t in RAW_COLUMNS}
    for table in SNAPSHOT_TABLES:
        if text[table].isEmpty():
            raise GateFailed(f"{table} arrived empty; stored tables are unchanged")
    gate = load_gate(text, start_date).cache()
    failed = gate.filter(F.col("failures") > 0).count() > 0
    if failed:
        if raise_on_failure:
            raise GateFailed("raw load gate failed; stored tables are unchanged")
        return gate
    for table in SNAPSHOT_TABLES:
        load_snapshot(text[table], f"{store_root}/{table}")
    for table in CHART_TABLES:
        load_window(text[table], f"{store_root}/{table}", start_date)
    return gate


def load_snapshot(df: DataFrame, target: str) -> None:
    """Replace a catalogue snapshot whole, stamping ``_loaded_at``."""
    replace_from(df.select("*", F.current_timestamp().alias(LOADED_AT)), target)


def load_window(df: DataFrame, target: str, start_date: str) -> None:
    """Replace a chart's rows whose date text is on or after ``start_date``,
    stamping ``_loaded_at``; older days stay as stored."""
    window = quality.raw_window(df, start_date).select("*", F.current_timestamp().alias(LOADED_AT))
    replace_from(window, target, "date", start_date)


def load_csv_files(
    spark: SparkSession, files: dict[str, str], store_root: str, start_date: str = "2025-01-01"
) -> DataFrame:
    """Load the four raw tables from their published CSV files (``read_raw_csv``).

    Catalogues are replaced whole and charts from ``start_date`` on; repeated rows stay.
    All four are written before any becomes visible: when one has no rows to load, the job
    raises ``GateFailed`` and every stored table stays as it was.

    Returns what arrived, one row per ``table_name`` and ``column_name``: ``row_count``,
    ``filled_count`` (values that aren't NULL) and ``text_length`` (their characters)."""
    written = {}
    for table in RAW_COLUMNS:
        rows = read_raw_csv(spark, files[table], table)
        day = "date" if table in CHART_TABLES else None
        rows = quality.raw_window(rows, start_date) if day else rows.hint("rebalance")
        rows = rows.select("*", F.current_timestamp().alias(LOADED_AT))
        target = f"{store_root}/{table}"
        piece = write_piece(rows, target, day)
        written[table] = target, piece, rows.schema, start_date if day else None
    arrived = {t: read_piece(spark, target, piece, columns) for t, (target, piece, columns, _) in written.items()}
    for table, rows in arrived.items():
        if rows.isEmpty():
            raise GateFailed(f"{table} arrived without rows to load; stored tables are unchanged")
    for target, piece, columns, since in written.values():
        list_piece(spark, target, piece, columns, since)
    return reduce(DataFrame.unionByName, [column_report(rows, t) for t, rows in arrived.items()])


def column_report(rows: DataFrame, table: str) -> DataFrame:
    """How many rows a raw table has, and per column how many values and characters."""
    counted = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(c).alias("filled_count"),
            F.coalesce(F.sum(F.length(c)), F.lit(0)).cast("long").alias("text_length"),
        )
        for c in RAW_COLUMNS[table]
    ]
    return rows.agg(F.array(*counted).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))


def row_digest(rows: DataFrame) -> list[Column]:
    """128 bits that tell different rows apart, so that only these need to be shuffled to
    count them.  NULL differs from every value."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in rows.columns])
    return [F.xxhash64(F.lit(seed), nulls, *rows.columns).alias(f"_digest_{seed}") for seed in (1, 2)]


def compact_charts(spark: SparkSession, store_root: str, file_bytes: int = 64 << 20) -> DataFrame:
    """Merge the many small files that daily loads leave in the stored charts.

    Returns per ``table_name`` the rows stored afterwards (``row_count``), how many of them
    differ (``distinct_rows``), and the data files before and after."""
    parts = []
    for table in CHART_TABLES:
        target = f"{store_root}/{table}"
        before, _ = current_files(spark, target)
        compact(spark, target, "date", file_bytes)
        after, _ = current_files(spark, target)
        stored = read_stored(spark, store_root, table)
        copies = stored.groupBy(*row_digest(stored)).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(
                F.lit(table).alias("table_name"), "row_count", "distinct_rows",
                F.lit(before).cast("long").alias("files_before"), F.lit(after).cast("long").alias("files_after"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def refresh_recent_days(
    spark: SparkSession, fresh: DataFrame, target: str, days: int = 7, day_column: str = "chart_date"
) -> DataFrame:
    """Rebuild the last ``days`` stored chart days of a table stored by day.

    ``fresh`` is the table's content recomputed from the raw data now.  From the
    latest stored day minus ``days - 1`` on, its rows (late rows included) take the
    place of the stored ones, and days that it lacks disappear; earlier days stay.
    Without a stored table, ``fresh`` is written whole.  Returns the stored table.
    """
    stored = read_current(spark, target, day_column)
    latest = None if stored is None else stored.agg(F.max(F.col(day_column).cast("date"))).first()[0]
    if latest is None:
        replace_from(fresh, target, day_column)
    else:
        cutoff = (latest - timedelta(days=days - 1)).isoformat()
        replace_from(fresh.filter(F.col(day_column) >= F.lit(cutoff)), target, day_column, cutoff)
    return read_current(spark, target, day_column)


# Reference SQL (DuckDB) of the load gate over the raw tables, window from 2025-01-01.
def _chart_gate_sql(table: str, start: str = "2025-01-01") -> str:
    w = f"(SELECT * FROM {table} WHERE date >= '{start}')"
    return f"""
SELECT '{table}' AS table_name, 'window_not_empty' AS check_name, 'error' AS severity,
       CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures FROM {w}
UNION ALL SELECT '{table}', 'null_keys', 'error',
       count(*) FILTER (WHERE date IS NULL OR country IS NULL OR rank IS NULL OR uri IS NULL) FROM {w}
UNION ALL SELECT '{table}', 'duplicate_positions', 'error', count(*)
       FROM (SELECT 1 FROM {w} GROUP BY date, country, rank HAVING count(*) > 1)
UNION ALL SELECT '{table}', 'rank_range', 'error',
       count(*) FILTER (WHERE CAST(rank AS INTEGER) NOT BETWEEN 1 AND 200) FROM {w}"""


LOAD_GATE_SQL = "\nUNION ALL".join(
    [_chart_gate_sql("charts_songs_daily"), _chart_gate_sql("charts_artists_daily")]
    + [
        f"""
SELECT '{t}', 'duplicate_keys', 'error', CAST(count(*) - count(DISTINCT {k}) AS BIGINT) FROM {t}"""
        for t, k in SNAPSHOT_TABLES.items()
    ]
)
