"""CSV loads and compaction.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from chartmart.sources import loads, store
from chartmart.sources.raw import ARTIST_COLUMNS, RAW_COLUMNS, SONG_COLUMNS, raw_schema, read_raw_csv


def write_csv(folder, table, rows, columns=None, end="\n"):
    """A CSV file of the given text fields (already quoted where needed)."""
    columns = columns or RAW_COLUMNS[table]
    path = folder / f"{table}.csv"
    lines = [",".join(columns)] + [",".join(r.get(c, "") for c in columns) for r in rows]
    path.write_bytes((end.join(lines) + end).encode())
    return str(path)


def published(folder, other=None):
    rows = {
        "charts_songs_daily": [{"date": "2024-12-31", "uri": "t:0"}, {"date": "2025-01-02", "uri": "t:1"}, {"date": "2025-01-02", "uri": "t:1"}],
        "charts_artists_daily": [{"date": "2025-01-02", "uri": "a:1"}],
        "songs": [{"track_uri": "t:1", "track_name": "Made Up"}],
        "artists": [{"artist_uri": "a:1", "artist_name": "None"}],
    } | (other or {})
    folder.mkdir()
    return {t: write_csv(folder, t, r) for t, r in rows.items()}


def stored(spark, root, table):
    return sorted(tuple(r)[:-1] for r in loads.read_stored(spark, root, table).collect())


FIELDS = {
    '" two  spaces "': " two  spaces ",
    "\tx ": "\tx ",
    "007": "007",
    "NA": "NA",
    '"N/A"': "N/A",
    "None": "None",
    '""': None,
    "": None,
    '" "': " ",
    '"a,b"': "a,b",
    '"said ""hi"""': 'said "hi"',
    '"""": ': None,  # taken out below: not a well-formed field
    "back\\slash": "back\\slash",
    '"ends in \\"': "ends in \\",
    '"\\"""': '\\"',
    '"line one\nline two"': "line one\nline two",
    '"carriage\r\nreturn"': "carriage\r\nreturn",
    "#no comment": "#no comment",
    "é ": "é ",
}
del FIELDS['"""": ']


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_fields_arrive_as_written(spark, tmp_path, end):
    rows = [{"artist_uri": f"a:{i}", "artist_name": field} for i, field in enumerate(FIELDS)]
    # Other order, and a column that the table doesn't have.
    path = write_csv(tmp_path, "artists", rows, ["extra", *reversed(ARTIST_COLUMNS)], end)
    got = {r["artist_uri"]: r["artist_name"] for r in read_raw_csv(spark, path, "artists").collect()}
    assert got == {f"a:{i}": value for i, value in enumerate(FIELDS.values())}


def test_a_missing_column_or_field_fails(spark, tmp_path):
    path = write_csv(tmp_path, "songs", [{"track_uri": "t:1"}], SONG_COLUMNS[:-1])
    with pytest.raises(ValueError, match="all_uris"):
        read_raw_csv(spark, path, "songs")
    (tmp_path / "short.csv").write_text(",".join(SONG_COLUMNS) + "\nt:1,name\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_raw_csv(spark, str(tmp_path / "short.csv"), "songs").collect()


def test_csv_load_reports_and_repeats(spark, tmp_path):
    root = str(tmp_path / "store")
    files = published(tmp_path / "csv")
    for _ in range(2):
        report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in loads.load_csv_files(spark, files, root).collect()}
        assert len(report) == sum(map(len, RAW_COLUMNS.values()))
        assert report["charts_songs_daily", "uri"] == (2, 2, 6)
        assert report["songs", "label"] == (1, 0, 0)
        assert [r[3] for r in stored(spark, root, "charts_songs_daily")] == ["t:1", "t:1"]
    everything = loads.load_csv_files(spark, files, root, "2024-01-01")
    assert everything.where("column_name = 'date' and table_name = 'charts_songs_daily'").first()["row_count"] == 3


@pytest.mark.parametrize("table", list(RAW_COLUMNS))
def test_an_empty_csv_table_changes_nothing(spark, tmp_path, table):
    root = str(tmp_path / "store")
    loads.load_csv_files(spark, published(tmp_path / "first"), root)
    before = {t: stored(spark, root, t) for t in RAW_COLUMNS}
    changed = {"songs": [{"track_uri": "t:9"}], "artists": [{"artist_uri": "a:9"}]}
    later = published(tmp_path / "later", changed | {table: []})
    with pytest.raises(loads.GateFailed, match=table):
        loads.load_csv_files(spark, later, root)
    assert {t: stored(spark, root, t) for t in RAW_COLUMNS} == before


def chart_days(spark, days, uri):
    when = dt.datetime(2026, 1, 1)
    rows = [(f"2025-01-{d:02}",) + (None,) * 2 + (uri,) + (None,) * 14 + (when,) for d in days for _ in range(2)]
    return spark.createDataFrame(rows, raw_schema("charts_songs_daily"))


def test_digests_tell_different_rows_apart(spark):
    rows = [("a", None), (None, "a"), ("a", None), ("ab", "c"), ("a", "bc"), ("", "a"), (None, None), (None, None)]
    table = spark.createDataFrame(rows, "x string, y string")
    assert table.select(*loads.row_digest(table)).distinct().count() == len(set(rows))
