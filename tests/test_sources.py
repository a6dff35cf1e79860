"""Tests for tables, keyed writes, extracts and the database reader."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tenderlake.jobs.compaction import compact
from tenderlake.schemas import LONG, TEXT, struct
from tenderlake.sources import extracts, sinks
from tenderlake.sources.folder import Folder
from tenderlake.sources.table import MAX_SMALL_LOADS, Table
from tests.rows import ts, create_df, source, values

SCHEMA = struct(id=LONG, day=LONG, note=TEXT)

EDGE_CASE_ROWS = [
    {
        "id": 2**62 + 1,
        "data_coleta": ts("2026-03-08T02:30:00.000001"),
        "uf": "",
        "objeto": "a  ",
    },
    {"id": -5, "objeto": 'linha\r\n"dois" \u2028 😀', "dados_json": "x" * 100_000},
    {"id": 0},
]


@pytest.fixture
def table(warehouse):
    return warehouse.table("notes", SCHEMA)


def notes(*rows):
    return create_df(SCHEMA, list(rows))


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse, table):
    assert (table.exists(), table.read().columns, table.read().count()) == (
        False,
        SCHEMA.names,
        0,
    )
    with pytest.raises(FileNotFoundError):
        warehouse.table("undeclared").read()


def test_columns_are_matched_by_name_and_type(table):
    table.replace(
        create_df("note string, extra int, day long, id long", [("a", 0, 5, 1)])
    )
    assert values(table.read()) == [(1, 5, "a")]
    with pytest.raises(ValueError, match="day, note"):
        table.append(create_df("id long, day string", [(2, "5")]))


def test_reader_keeps_snapshot_when_table_is_overwritten_from_it(table):
    table.replace(notes((1,), (2,)))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id = 2"))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([1, 2], [2])


def test_failed_and_uncommitted_writes_are_not_visible(spark, table):
    table.replace(notes((1,)))
    fail_on_last_row = F.when(F.col("id") == 999, F.raise_error("disk full")).otherwise(
        "fine"
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(
            spark.range(1000).withColumns(
                {"day": F.col("id"), "note": fail_on_last_row}
            )
        )
    uncommitted = table.stage(notes((2,)))
    table.append(notes((3,)))
    assert values(table.read(), "id") == [1, 3]
    assert f"{table.path}/data/{uncommitted.folders[0]}" in table.unused_folders()


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("1.json", "primeira versão")
    with pytest.raises(FileExistsError):
        folder.write_text("1.json", "outra")
    assert (folder.names(), folder.read_text("1.json")) == (
        ["1.json"],
        "primeira versão",
    )


def test_append_new_keeps_batch_duplicates_and_skips_existing_and_null_keys(
    table, either_size
):
    table.replace(notes((1, 1, "old"), (None, 1, "old")))
    for _ in range(2):
        sinks.append_new(
            table, notes((1, 2, "new"), (2, 2, "a"), (2, 2, "a"), (None, 2)), ["id"]
        )
    assert values(table.read(), "id", "note") == [
        (None, "old"),
        (1, "old"),
        (2, "a"),
        (2, "a"),
    ]


def test_upsert_replaces_rows_unless_existing_row_is_newer(table):
    table.replace(notes((1, 5), (1, 3), (2, 5), (2, 9), (3, None), (4, 1), (None, 1)))
    updates_df = notes(
        (1, 5, "tie"), (2, 7, "late"), (3, None, "tie"), (4, None, "undated")
    )
    for _ in range(2):
        sinks.upsert(
            table, updates_df.union(notes((5, 1, "a"), (5, 2, "b"))), ["id"], ["day"]
        )
        assert values(table.read()) == [
            (None, 1, None),
            (1, 5, "tie"),
            (2, 5, None),
            (2, 9, None),
            (3, None, "tie"),
            (4, 1, None),
            (5, 2, "b"),
        ]


def test_upsert_range_partitions_adopted_files_once_then_rewrites_only_affected_ranges(
    table, tmp_path
):
    existing_path = str(tmp_path / "data" / "existing")
    notes(*((n * 37 % 100, 1) for n in range(100))).write.parquet(existing_path)
    table.adopt(existing_path)
    layouts = []
    for updated_id in (99, 98):
        sinks.upsert(
            table,
            notes((updated_id, 2)),
            ["id"],
            ["day"],
            file_rows=13,
            files_per_range=2,
        )
        layouts.append(set(table.version().folders))

    assert (len(layouts[0]), len(layouts[0] - layouts[1])) == (4, 1)
    assert values(table.read(), "id", "day") == [
        (n, 2 if n >= 98 else 1) for n in range(100)
    ]
    assert values(table.spark.read.parquet(existing_path), "day") == [1] * 100


def test_upsert_splits_wide_rows_across_files_by_byte_size(table):
    for day, ids in ((1, range(100)), (2, range(50, 200))):
        updates_df = notes(*((n, day, "x" * 1000) for n in ids))
        sinks.upsert(table, updates_df, ["id"], ["day"], file_bytes=20_000)
        assert (
            max(values(table.read().groupBy("_metadata.file_path").count(), "count"))
            <= 25
        )
    assert values(table.read(), "id", "day") == [
        (n, 1 if n < 50 else 2) for n in range(200)
    ]


def test_many_commits_keep_file_count_and_version_file_size_bounded(table, monkeypatch):
    df = notes(*((n,) for n in range(200))).withColumn("load", F.col("id"))
    staged = table.stage_split(df, "load")
    monkeypatch.delattr(Folder, "names")
    for load_id in range(200):
        table.commit(staged.part(load_id), append=True, rows=load_id + 1)
        if load_id == 149:
            start_version = table.version()

    assert len(table.read().inputFiles()) <= MAX_SMALL_LOADS
    assert (
        max(file.stat().st_size for file in Path(table.path).glob("versions/*.json"))
        < 2_500
    )
    assert (table.count(), values(table.read(), "id")) == (200, list(range(200)))
    assert values(table.appended_between(start_version, table.version()), "id") == list(
        range(150, 200)
    )


def test_compaction_skips_large_files_and_recovers_from_failure(
    table, tmp_path, monkeypatch
):
    existing_path = str(tmp_path / "existing")
    for rows in (
        notes(*((n, n, str(n)) for n in range(5000))),
        notes((1,)),
        notes((None,)),
    ):
        rows.coalesce(1).write.parquet(existing_path, mode="append")
    large_file = max(
        Path(existing_path).glob("*.parquet"), key=lambda file: file.stat().st_size
    )
    table.adopt(existing_path)
    table.append(notes((1,), (1,)))
    start_version = table.version()
    rows = values(table.read())

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "_publish")
        compact(table, file_bytes=40_000)
    assert table.version() == start_version

    for _ in range(2):
        compact(table, file_bytes=40_000)
    files = [Path(file).name for file in table.read().inputFiles()]
    assert len(files) == 2 and large_file.name in files and values(table.read()) == rows
    assert table.version().number == start_version.number + 1
    assert table.appended_between(start_version, table.version()).isEmpty()


def test_superseded_file_is_not_read_after_upsert(table):
    table.replace(notes((1, 1)).coalesce(1))
    [superseded_file] = Path(table.path).glob("data/*/*.parquet")
    sinks.upsert(table, notes((1, 2)), ["id"], ["day"])
    # Corrupt the file so that any attempt to read it fails.
    superseded_file.write_bytes(b"not parquet")
    assert values(table.read(), "id", "day") == [(1, 2)]


def test_append_idempotent_skips_already_committed_batch(table):
    for batch_id in (1, 1, 2):
        sinks.append_idempotent(table, notes((batch_id,)), {"batch": batch_id})
    assert values(table.read(), "id") == [1, 2]


def test_json_lines_round_trip_is_lossless(spark, tmp_path):
    df = source(*EDGE_CASE_ROWS)
    export_dir = tmp_path / "export"
    extracts.write_json_lines(df.coalesce(1), str(export_dir), files=2)
    assert len(list(export_dir.glob("*.json"))) == 2
    assert values(extracts.read_extract(spark, str(export_dir), "json")) == values(df)


def test_read_extract_raises_on_truncated_json(spark, tmp_path):
    # Simulate an export with a truncated last line.
    (tmp_path / "part.json").write_text('{"id": 1}\n{"id": 2, "uf"')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        extracts.read_extract(spark, str(tmp_path), "json").collect()


def test_filter_by_state_matches_exactly_and_prevents_sql_injection(spark):
    df = source(*({"uf": uf} for uf in ("SP", "sp", " SP ", None)))
    assert values(extracts.filter_by_state(df, "SP"), "uf") == ["SP"]
    assert extracts.filter_by_state(df, "SP' OR '1'='1").isEmpty()


def test_write_in_id_order_sorts_ids_across_files(spark, tmp_path):
    ids = [(i * 7919) % 1000 * 2**30 - 2**35 for i in range(1000)]
    path = str(tmp_path / "ordered")
    positions_df = extracts.write_in_id_order(source(*({"id": n} for n in ids)), path)
    files = sorted(Path(path).glob("*.parquet"))
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["id"].to_pylist()
    ] == sorted(ids)
    assert values(positions_df, "position", "id") == list(
        enumerate(sorted(ids), start=1)
    )
