import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallybeam import Settings
from tallybeam.storage import tables
from tallybeam.storage.partitions import merge_id_range_partitions
from tallybeam.storage.scratch import materialize, get_checkpoint_dir
from tallybeam.storage.warehouse import Warehouse
from tests.frames import create_df, collect_sorted_tuples
from tests.untouched import left_alone


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "key string, value int", values)


def test_overwrite_does_not_affect_existing_reader(warehouse, rows):
    snapshot_df = warehouse.publish("raw/t", rows(("a", 1)))
    warehouse.publish("raw/t", rows(("b", 2)))
    assert collect_sorted_tuples(snapshot_df) == [("a", 1)]
    assert collect_sorted_tuples(warehouse.table("raw/t").read()) == [("b", 2)]


def test_uncommitted_write_is_not_visible(warehouse, rows, stopping):
    warehouse.publish("raw/t", rows(("a", 1)))
    with stopping("raw/t", version=2, committed=False):
        warehouse.publish("raw/t", rows(("b", 2)))
    assert collect_sorted_tuples(warehouse.table("raw/t").read()) == [("a", 1)]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("raw/t").read()


def test_replace_partitions_overwrites_only_specified_partitions(warehouse, rows):
    table = warehouse.table("raw/t", F.col("key"))
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c/d", 4), (None, 5), ("", 6)), 0)
    unchanged_dir = table.folders()["c_d"]
    table.replace_partitions(
        rows(("a", 7), (None, 8)),
        table.partitions_of(rows(("a", 0), ("b", 0), ("", 0))),
        1,
    )
    assert collect_sorted_tuples(table.read()) == [("a", 7), ("c/d", 4), (None, 8)]
    assert (
        collect_sorted_tuples(table.read(["a", "b"])) == [("a", 7)]
        and collect_sorted_tuples(table.read(["b"])) == []
    )
    assert table.folders()["c_d"] == unchanged_dir
    assert table.has_applied(1) and not table.has_applied(2)


def test_replace_partitions_rejects_rows_outside_specified_partitions(warehouse, rows):
    table = warehouse.table("raw/t", F.col("key"))
    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="outside the named partitions"):
        table.replace_partitions(rows(("a", 2)), {"b"})


def test_folders_expire_when_unreferenced_by_retained_versions(warehouse, rows):
    table = warehouse.table("raw/t", F.col("key"))
    table.replace(rows(("a", 0), ("b", 0)))
    for value in (1, 2, 3):
        table.replace_partitions(rows(("a", value)), {"a"})
    assert [
        Path(folder).name[:8] for folder in table.expired_folders(versions_kept=2)
    ] == ["00000002"]


def test_concurrent_write_conflict_fails_without_losing_committed_data(
    warehouse, rows, monkeypatch
):
    slow_writer, fast_writer = (
        warehouse.table("raw/t", F.col("key")) for _ in range(2)
    )
    slow_writer.replace(rows(("a", 1)))
    original_write = slow_writer._write
    monkeypatch.setattr(
        slow_writer,
        "_write",
        lambda df, **kwargs: fast_writer.replace_partitions(rows(("b", 2)), {"b"})
        or original_write(df, **kwargs),
    )
    with pytest.raises(FileExistsError):
        slow_writer.replace_partitions(rows(("c", 3)), {"c"})
    assert collect_sorted_tuples(slow_writer.read()) == [("a", 1), ("b", 2)]


def test_replace_partitions_rejects_schema_mismatch(spark, warehouse, rows):
    table = warehouse.table("raw/t", F.col("key"))
    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="has the columns"):
        table.replace_partitions(
            create_df(spark, "key string, value string", [("b", "1")]), {"b"}
        )


def test_csv_export_round_trips_nulls_empty_strings_and_quotes(warehouse, rows):
    edge_cases_df = rows((None, 1), ("", 2), (' say "a,b"\nagain ', 3))
    assert collect_sorted_tuples(
        warehouse.export("t", edge_cases_df, "csv")
    ) == collect_sorted_tuples(edge_cases_df)


def test_previous_export_is_preserved_on_failure_and_archived_on_success(
    spark, warehouse, rows
):
    warehouse.export("t", rows(("a", 1)))
    with pytest.raises(Exception, match="stopped by the test"):
        warehouse.export(
            "t", spark.range(1).select(F.raise_error("stopped by the test").cast("int"))
        )
    assert collect_sorted_tuples(spark.read.parquet(warehouse.path("exports/t"))) == [
        ("a", 1)
    ]
    warehouse.export("t", rows(("b", 2)))
    assert collect_sorted_tuples(spark.read.parquet(warehouse.path("exports/t"))) == [
        ("b", 2)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("archive/t/00000001"))
    ) == [("a", 1)]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, rows, tmp_path):
    warehouse.publish("raw/t", rows(("a", 1)))
    warehouse.table("prepared/t").mirror(warehouse.table("raw/t"))
    copy_dir = shutil.copytree(warehouse.root, tmp_path / "copy")
    mirrored_df = tables.Table(spark, f"{copy_dir.as_uri()}/prepared/t").read()
    assert collect_sorted_tuples(mirrored_df) == [("a", 1)]
    assert all(
        path.startswith(f"{copy_dir.as_uri()}/raw/t/")
        for path in mirrored_df.inputFiles()
    )


def test_materialized_data_and_temporary_warehouses_use_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.startswith(Path(checkpoint_dir).as_uri())
        for path in materialize(rows(("a", 1))).inputFiles()
    )
    first_root, second_root = (Warehouse(spark, Settings()).root for _ in range(2))
    assert first_root != second_root and first_root.startswith(checkpoint_dir)


def stub_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert get_checkpoint_dir(
        stub_session_without_checkpoint_dir("local[8]")
    ).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session_without_checkpoint_dir("yarn"))


def test_unknown_target_is_rejected():
    with pytest.raises(ValueError, match="target"):
        Settings(target="../prod")


def test_id_range_partitions_widen_as_table_grows(spark, warehouse):
    table = warehouse.table("ids")

    def append_ids(start, end):
        incoming_df = spark.range(start, end)
        merge_id_range_partitions(
            table,
            incoming_df,
            ["id"],
            lambda existing_df: (
                incoming_df if existing_df is None else existing_df.union(incoming_df)
            ),
        )

    append_ids(0, 1000)
    with left_alone(table, "2"):
        append_ids(1000, 1100)
    assert sorted(table.folders()) == list("01234")
    append_ids(2**20, 2**20 + 1)
    with left_alone(table, "512"):
        append_ids(1100, 1200)
    assert sorted(table.folders()) == ["0", "512"]
    assert collect_sorted_tuples(table.read()) == list(zip([*range(1200), 2**20]))


@pytest.mark.parametrize(
    ("new_id", "bits"),
    [
        (None, 8),
        (2**18 - 1, 8),
        (2**18, 9),
        (-(2**18) - 1, 9),
        (2**63 - 1, 53),
        (-(2**63), 54),
    ],
)
def test_id_range_partitions_widen_only_for_out_of_range_ids(
    spark, warehouse, new_id, bits
):
    table = warehouse.table("ids")
    initial_df, incoming_df = (
        create_df(spark, "id bigint", [(value,)]) for value in (1, new_id)
    )
    assert collect_sorted_tuples(
        merge_id_range_partitions(table, initial_df, ["id"], lambda _: initial_df)
    ) == [(1,)]
    assert collect_sorted_tuples(
        merge_id_range_partitions(table, incoming_df, ["id"], incoming_df.union)
    ) == [(new_id,)]
    assert table.has_stamp(str(bits))
    with left_alone(table, "0"):
        assert (
            collect_sorted_tuples(
                merge_id_range_partitions(table, incoming_df, ["id"], incoming_df.union)
            )
            == [(new_id,)] * 2
        )
