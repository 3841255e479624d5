from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallybeam.operators.documents import text
from tallybeam.sources.feeds import parse_latest_documents, explode_latest_items
from tallybeam.sources.sheets import ParsedFeed
from tallybeam.sources.tables import SourceError, check_sources
from tests.frames import create_df, collect_sorted_tuples


def test_check_sources_reports_all_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"customer": [1], "dbid": ["A"], "added": [0]}),
        tmp_path / "ar_customer.parquet",
    )
    with pytest.raises(SourceError) as exc_info:
        check_sources(spark, str(tmp_path), ["ar_customer", "gl_txn"])
    for message in (
        "ar_customer.customer is bigint",
        "ar_customer.name is missing",
        "gl_txn cannot be read",
    ):
        assert message in str(exc_info.value)
    assert "added" not in str(exc_info.value)


def test_empty_array_does_not_overwrite_previous_items(spark):
    feed_df = create_df(
        spark,
        "entity_id bigint, feed string, modified timestamp_ntz, payload string",
        [
            (1, "f", datetime(2025, 1, 1), '{"v": "first", "l": [{"v": "stale"}]}'),
            (
                1,
                "f",
                datetime(2025, 1, 2),
                '{"v": "second", "l": [{"v": "a"}, {"v": "b"}]}',
            ),
            (1, "f", datetime(2025, 1, 3), '{"v": "third", "l": []}'),
            (1, "f", None, '{"v": "undated", "l": [{"v": "undated"}]}'),
            (1, "other", datetime(2025, 1, 4), '{"v": "other", "l": [{"v": "other"}]}'),
        ],
    )
    assert collect_sorted_tuples(
        parse_latest_documents(feed_df, "f", "id", {"v": text("v")})
    ) == [(1, "third")]
    assert collect_sorted_tuples(
        explode_latest_items(feed_df, "f", "id", "l", {"v": text("v")}, "place")
    ) == [(1, 0, "a"), (1, 1, "b")]


def test_parser_rejects_malformed_lines_but_tolerates_invalid_values(spark):
    # Synthetic payroll lines.
    commas = "," * 30_000
    well_formed = [
        'Z1,"Doe, ""Jo""",2025-01-31, REG ,8.00,#REF!,,"",',
        f'Z2,,2025-02-30,,,,,,"{commas}"',
    ]
    malformed = ["Z3,a,b", "Z4,,,,,,,,,", "", None, commas]
    lines_df = create_df(
        spark,
        "line_no bigint, feed string, content string",
        ((n, "payroll", c) for n, c in enumerate(well_formed + malformed)),
    )
    assert collect_sorted_tuples(ParsedFeed.parse(lines_df, "payroll").accepted) == [
        (
            0,
            "Z1",
            'Doe, "Jo"',
            date(2025, 1, 31),
            " REG ",
            Decimal(8),
            None,
            None,
            None,
            None,
        ),
        (1, "Z2", *[None] * 7, commas),
    ]
    assert collect_sorted_tuples(
        ParsedFeed.parse(lines_df, "payroll").rejected, "line_no", "reason"
    ) == [
        (2, "expected 9 fields"),
        (3, "expected 9 fields"),
        (4, "blank line"),
        (5, "blank line"),
        (6, "expected 9 fields"),
    ]
