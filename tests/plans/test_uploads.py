"""Test that weekly sheets and rosters are parsed once and runs read only new or latest data. All data is synthetic."""

import os
from datetime import datetime
from itertools import count

import pytest

from tallybeam.catalog import products
from tests.frames import collect_sorted_tuples
from tests.made_up_sources import write_source_file
from tests.plans.rows import make_sheet_lines
from tests.untouched import left_alone, unreadable


@pytest.fixture
def land(tmp_path):
    mtimes = count(1_700_000_000)

    def write_sheets(file_name, *sheets):
        path = tmp_path / "sheet_lines.parquet" / file_name
        write_source_file(
            path, "sheet_lines", [line for lines in sheets for line in lines]
        )
        os.utime(path, (next(mtimes),) * 2)
        return path

    return write_sheets


@pytest.fixture
def jobs_in_progress(spark, tmp_path, settings):
    return lambda: [
        job
        for (job,) in collect_sorted_tuples(
            products()["books_wip_sheet"](spark, str(tmp_path), settings), "job"
        )
    ]


def wip(file_name, *jobs):
    return make_sheet_lines(
        "wip",
        file_name,
        *(job if "broken" in job else f"{job},,,,,,,," for job in jobs),
    )


def test_incremental_run_reads_only_new_files_and_latest_partition(
    land, jobs_in_progress, warehouse
):
    lines_table = warehouse.table("state/uploads/wip/lines")
    first_file = land(
        "1.parquet", wip("2025-10-03 a", "old", "broken"), wip("2025-10-10 a", "A")
    )
    assert jobs_in_progress() == ["A"]

    second_file = land(
        "2.parquet",
        wip("2025-10-10 b", "B"),
        wip("2025-09-05 late", "late"),
        wip("undated", "none"),
    )
    other_feed_file = land(
        "3.parquet", make_sheet_lines("aging", "2025-10-17", ",J,,,,,,")
    )
    with unreadable(first_file), left_alone(lines_table, "2025-10-03"), left_alone(
        lines_table, "rejected"
    ):
        assert jobs_in_progress() == ["A", "B"]
    with unreadable(first_file, second_file, other_feed_file), left_alone(
        lines_table, "2025-09-05"
    ):
        assert jobs_in_progress() == ["A", "B"]
    assert lines_table.version() == 2
    assert collect_sorted_tuples(
        warehouse.table("rejected/wip").read(), "file_name", "line_no"
    ) == [("2025-10-03 a", 2)]


def test_overwriting_source_file_removes_its_previous_lines(
    land, jobs_in_progress, warehouse
):
    land("1.parquet", wip("2025-10-03", "old"))
    land("2.parquet", wip("2025-10-10", "withdrawn", "broken"))
    assert jobs_in_progress() == ["withdrawn"]
    land("2.parquet", wip("2025-10-17", ""))
    assert jobs_in_progress() == ["old"]
    assert warehouse.table("rejected/wip").read().isEmpty()


@pytest.mark.parametrize("table", ["wip/lines", "wip/contents"])
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    land, jobs_in_progress, warehouse, stopping, table
):
    land("1.parquet", wip("2025-10-10 a", "A"))
    jobs_in_progress()
    land("2.parquet", wip("2025-10-10 b", "B", "broken"))
    with stopping(table, version=2, committed=True):
        jobs_in_progress()
    assert jobs_in_progress() == ["A", "B"]
    assert collect_sorted_tuples(warehouse.table("rejected/wip").read(), "content") == [
        ("broken",)
    ]


def test_reuploaded_older_roster_becomes_current(spark, tmp_path, settings, land):
    def make_roster(file_name, associate_id, day, line_no):
        (line,) = make_sheet_lines(
            "headcount",
            file_name,
            f"{associate_id},,,,,,,,,",
            modified=datetime(2025, 1, day),
        )
        return [{**line, "line_no": line_no}]

    def get_current_associates():
        return collect_sorted_tuples(
            products()["current_headcount"](spark, str(tmp_path), settings),
            "associate_id",
        )

    land(
        "1.parquet", make_roster("a.csv", "A1", 1, 1), make_roster("b.csv", "B1", 2, 1)
    )
    assert get_current_associates() == [("B1",)]
    land("2.parquet", make_roster("a.csv", "A2", 3, 2))
    assert get_current_associates() == [("A1",), ("A2",)]
