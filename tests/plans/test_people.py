"""Tests for payroll and headcount. All employee and pay data is synthetic."""

from datetime import datetime

from tallybeam.plans.people.headcount import current_headcount, reporting_chain_rollup
from tallybeam.plans.people.payroll import payroll_decoded
from tests.frames import collect_sorted_tuples
from tests.plans.rows import make_sheet_lines


def make_employee_line(associate_id, manager_id="", salary=""):
    return f"{associate_id},{manager_id},,,,,,,,{salary}"


def test_payroll_accounts_of_any_length_are_decoded(spark, sources):
    expected_by_account = {
        "99-14A/L14/22-04-14700.": ("99-14", "A", "Admin", "L14", "22-04-14700"),
        "99.-14F/L1.49/22-04-147005/x": ("99-14", "F", "Field", "L14", "22-04-14700"),
        "99-14p//": ("99-14", "p", "N/A", "", ""),
        "0/L14": ("", "", "N/A", "L14", None),
        "": (None, None, "N/A", None, None),
    }
    lines = make_sheet_lines(
        "payroll",
        "hours.csv",
        *(f"ZQ7123,,,,,,,{account}," for account in expected_by_account),
    )
    columns = (
        "line_no",
        "employee_id",
        "prefix",
        "type_code",
        "employee_type",
        "location",
        "job_number",
    )
    assert collect_sorted_tuples(
        payroll_decoded(spark, sources(sheet_lines=lines)), *columns
    ) == [
        (line_no, "ZQ723", *fields)
        for line_no, fields in enumerate(expected_by_account.values(), 1)
    ]


def test_headcount_uses_file_with_latest_valid_line(spark, sources):
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    stale_line, updated_line, unchanged_line = make_sheet_lines(
        "headcount",
        "a.csv",
        make_employee_line("A", salary=1),
        make_employee_line("A", salary=2),
        make_employee_line("B"),
        modified=january,
    )
    lines = [
        stale_line,
        {**updated_line, "modified": february},
        unchanged_line,
        *make_sheet_lines(
            "headcount", "b.csv", make_employee_line("gone"), modified=january
        ),
        *make_sheet_lines("headcount", "c.csv", "not a roster", modified=march),
    ]
    assert collect_sorted_tuples(
        current_headcount(spark, sources(sheet_lines=lines)),
        "associate_id",
        "annual_salary",
    ) == [("A", 2), ("B", None)]


def test_reporting_chain_rollup_does_not_double_count_cycles(spark, sources):
    roster = [
        make_employee_line("A", "B", 1),
        make_employee_line("B", "A", 10),
        make_employee_line("C", "B", 100),
        make_employee_line("D", "C"),
        make_employee_line("E", "E", 5),
    ]
    assert collect_sorted_tuples(
        reporting_chain_rollup(
            spark, sources(sheet_lines=make_sheet_lines("headcount", "a.csv", *roster))
        )
    ) == [
        ("A", 1, 3, 110),
        ("B", 2, 3, 101),
        ("C", 1, 1, 0),
        ("D", 0, 0, 0),
        ("E", 0, 0, 0),
    ]
