"""Where jobs store tables, and how whole-table replacements are published.

Stored tables live below a root folder on shared storage.  When a job is not
given one, ``workspace_root`` takes the session's ``spark.checkpoint.dir``
(the cluster's shared scratch location) and falls back to the session's
warehouse folder.  Each run writes below its own fresh sub-folder.

A gold table is replaced as a whole by writing a new version to its own folder
and then appending one row to the store's manifest.  Readers resolve a table
through the manifest, so they see either the previous complete version or the
new complete version, never a half-written one.  Every publication writes new
folders, also under a build id used before, so nobody loses files while reading.
A table published by month can be changed in part: its next version has new folders
for the months that differ and shares all others with the version before.

A table that grows by day is stored as pieces.  Each write is a piece that holds
the table's content from one day on and takes the place of everything stored for
those days before, so a day that the new content lacks is gone.  A list of the
pieces, written last, makes a write visible at once.  ``compact`` merges pieces
when loads have left many.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("build_id", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("folders", T.ArrayType(T.StringType())),
    ]
)


MONTH = "_month"
PIECES = "_pieces"
PIECES_SCHEMA = "piece string, since string, columns string"


def workspace_root(spark: SparkSession) -> str:
    """The shared folder jobs may write to: ``spark.checkpoint.dir`` when the
    session names one, else the session's warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, below the workspace root."""
    return f"{workspace_root(spark)}/chartmart-{purpose}-{new_build_id()}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set to a fresh folder below
    the workspace root only when the session names none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = new_run_folder(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_build_id() -> str:
    """A build id that sorts by time and never repeats."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _month_of(day_column: str) -> Column:
    return F.coalesce(F.date_format(day_column, "yyyy-MM"), F.lit("none"))


def _write_months(df: DataFrame, path: str, day_column: str) -> dict[str, int]:
    """Write a folder for each month; returns these folders with their numbers of rows."""
    months = df.withColumn(MONTH, _month_of(day_column)).hint("rebalance", MONTH)
    months.write.partitionBy(MONTH).parquet(path)
    try:
        written = df.sparkSession.read.parquet(path).groupBy(F.col(MONTH).cast("string")).count().collect()
    except AnalysisException as empty:
        if empty.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        written = []
    return {f"{path}/{MONTH}={month}": rows for month, rows in written}


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    build_id: str | None = None,
    by_month: dict[str, str] | None = None,
) -> DataFrame:
    """Write each table as a new version and publish them in the manifest.

    ``by_month`` names the day column of tables that get a folder for each month.
    Returns ``(table_name, row_count)`` of the published versions.  Row counts
    are read back from the written files, not from the plan.
    """
    build_id = build_id or new_build_id()
    rows = []
    for name, df in tables.items():
        path = f"{root}/{name}/{new_build_id()}"
        folders = _write_months(df, path, by_month[name]) if name in (by_month or {}) else {}
        if folders:
            count = sum(folders.values())
        else:  # also a table by month without rows, which needs a file for its columns
            path = f"{path}/all"
            df.write.parquet(path)
            count = spark.read.parquet(path).count()
        rows.append((build_id, name, path, count, datetime.now(timezone.utc), list(folders) or None))
    return _announce(spark, root, rows)


def _announce(spark: SparkSession, root: str, rows: list[tuple]) -> DataFrame:
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    # One file, so that all tables of a build appear at once.
    manifest.coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")
    return manifest.select("table_name", "row_count")


def _read_version(spark: SparkSession, version: Row) -> DataFrame:
    return spark.read.parquet(*(version["folders"] or [version["path"]]))


def publish_changes(
    spark: SparkSession, root: str, changes: dict[str, DataFrame], keys: dict[str, list[str]], by_month: dict[str, str]
) -> None:
    """Publish the next version of tables of which some rows differ.

    ``changes`` has for each table the rows that differ, as structs ``old`` and ``new`` (null
    where a row is new or gone), told apart by ``keys``.  Only months with such rows are
    written again.  All tables appear at once; a stop before that leaves them as they were."""
    versions = {r["table_name"]: r for r in current_versions(spark, root).collect()}
    build_id, rows = new_build_id(), []
    for name, version in versions.items():
        folders, count = version["folders"], version["row_count"]
        path = version["path"]
        if name in changes and not changes[name].isEmpty():
            changed, day = changes[name], by_month.get(name)
            sizes = changed.agg(F.count("new") - F.count("old")).first()[0]
            kept, touched = [], [path]
            if folders:
                both = changed.select(F.explode(F.array(*(_month_of(f"{side}.{day}") for side in ("old", "new")))).alias("month"))
                months = {r["month"] for r in both.distinct().collect()}
                kept = [f for f in folders if f.rpartition("=")[2] not in months]
                touched = [f for f in folders if f not in kept]
            added = changed.where("new is not null").select("new.*")
            content = added
            if touched:
                same_key = [F.col(k).eqNullSafe(F.col(f"_old.{k}")) for k in keys[name]]
                gone = changed.where("old is not null").select(F.col("old").alias("_old"))
                stored = spark.read.parquet(*touched).select(*added.columns)
                content = stored.join(gone, reduce(and_, same_key), "left_anti").unionByName(added)
            path, count = f"{root}/{name}/{new_build_id()}", count + sizes
            if folders:
                folders = kept + list(_write_months(content, path, day))
            if not folders:
                path, folders = f"{path}/all", None
                content.write.parquet(path)
        rows.append((build_id, name, path, count, datetime.now(timezone.utc), folders))
    _announce(spark, root, rows)


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest published version of every table in the store."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}")
    latest = manifest.groupBy("table_name").agg(
        F.max(F.struct("published_at", "build_id", "path", "row_count", "folders")).alias("v")
    )
    return latest.select("table_name", "v.build_id", "v.path", "v.row_count", "v.folders")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current version of a published table."""
    row = current_versions(spark, root).filter(F.col("table_name") == table).first()
    if row is None:
        raise FileNotFoundError(f"table {table!r} has not been published under {root}")
    return _read_version(spark, row)


def read_build(spark: SparkSession, root: str, tables: list[str]) -> dict[str, DataFrame]:
    """The latest published build that has all ``tables``.

    The manifest is read once, so what is published afterwards doesn't mix in, however
    late the tables themselves are read."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}")
    wanted = manifest.filter(F.col("table_name").isin(tables))
    # A build id may be used again, so a build is told by the file that announced it.
    builds = wanted.groupBy(F.col("_metadata.file_path").alias("announced")).agg(
        F.max("published_at").alias("at"), F.map_from_entries(F.collect_list(F.struct("table_name", F.struct("path", "folders")))).alias("paths")
    )
    latest = builds.filter(F.size("paths") == len(tables)).orderBy(F.desc("at")).first()
    if latest is None:
        raise FileNotFoundError(f"no build with {', '.join(tables)} has been published under {root}")
    return {table: _read_version(spark, latest["paths"][table]) for table in tables}


def write_piece(df: DataFrame, target: str, day_column: str | None = None) -> str:
    """Write ``df`` as a piece of the table ``target`` that no reader sees yet.

    With a ``day_column`` every month has its own files, sorted by day, so that readers of
    few days skip the rest.  Small months share a task and large ones are split over several."""
    piece = new_build_id()
    if day_column is None:
        df.write.parquet(f"{target}/{piece}")
    else:
        months = df.withColumn(MONTH, F.substring(F.col(day_column).cast("string"), 1, 7)).hint("rebalance", MONTH)
        months.sortWithinPartitions(MONTH, day_column).write.partitionBy(MONTH).parquet(f"{target}/{piece}")
    return piece


def read_piece(spark: SparkSession, target: str, piece: str, columns: T.StructType) -> DataFrame:
    """The rows of a piece, listed or not."""
    return spark.read.schema(columns).parquet(f"{target}/{piece}").select(*columns.names)


def list_piece(spark: SparkSession, target: str, piece: str, columns: T.StructType, since: str | None = None) -> None:
    """Make a written piece the content of ``target`` from the day ``since`` on, or its
    whole content without ``since``."""
    row = spark.createDataFrame([(piece, since, columns.json())], PIECES_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{target}/{PIECES}")


def replace_from(df: DataFrame, target: str, day_column: str | None = None, since: str | None = None) -> None:
    """Make ``df`` the content of the table ``target`` from the day ``since`` on,
    or its whole content without ``since``; earlier days stay as stored."""
    list_piece(df.sparkSession, target, write_piece(df, target, day_column), df.schema, since)


def _current_pieces(spark: SparkSession, target: str) -> list[Row]:
    """The listed pieces that still hold current days, newest first."""
    try:
        pieces = spark.read.schema(PIECES_SCHEMA).parquet(f"{target}/{PIECES}").orderBy(F.desc("piece")).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    current, until = [], None
    for piece in pieces:
        if until is None or piece["since"] is None or piece["since"] < until:
            current.append(piece)
            until = piece["since"]
            if until is None:
                break
    return current


def read_current(spark: SparkSession, target: str, day_column: str | None = None) -> DataFrame | None:
    """The current content of a table written with ``replace_from``, or None if
    nothing was ever stored.  Only pieces that still hold current days are read."""
    current, until = None, None
    for piece in _current_pieces(spark, target):
        rows = read_piece(spark, target, piece["piece"], T.StructType.fromJson(json.loads(piece["columns"])))
        if until is not None:
            rows = rows.filter(F.col(day_column) < F.lit(until))
        current = rows if current is None else current.unionByName(rows)
        until = piece["since"]
    return current


def current_files(spark: SparkSession, target: str) -> tuple[int, int]:
    """Number and total bytes of the data files behind the current content."""
    folders = [f"{target}/{piece['piece']}" for piece in _current_pieces(spark, target)]
    if not folders:
        return 0, 0
    # Only names and lengths are read, not the files.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folders)
    return tuple(files.agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first())


def compact(spark: SparkSession, target: str, day_column: str, file_bytes: int = 64 << 20) -> None:
    """Merge the files of a table stored by day into as few of about ``file_bytes`` as hold it.

    Each file holds a range of days, so that a reader of few days still skips most of them.
    Rows stay as they are.  The merged piece takes the place of all others at once when it is
    listed; a stop before that leaves the table as it was.  Loads must not run meanwhile."""
    files, size = current_files(spark, target)
    wanted = max(1, size // file_bytes)
    if files > wanted:
        rows = read_current(spark, target, day_column)
        merged = rows.repartitionByRange(wanted, day_column).sortWithinPartitions(day_column)
        list_piece(spark, target, write_piece(merged, target), rows.schema)
