import re
from pathlib import Path

import pytest

from tallybeam import __main__ as command_line
from tallybeam.ad_hoc import sql
from tallybeam.catalog import products
from tallybeam.plans.quality.evidence import get_posting_store, update_posting_store
from tallybeam.storage.tables import Table
from tests.frames import collect_sorted_tuples
from tests.plans.rows import job, make_active_row


def test_list_describes_every_product(capsys):
    command_line.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == products().keys()


def test_documentation_lists_every_product():
    products_doc = (Path(__file__).parents[1] / "docs" / "products.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| \[`(\w+)`", products_doc, re.MULTILINE)) == set(
        products()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_product"],
        ["job_data", "--target", "prod"],
        ["job_data", "--save", "jobs"],
    ],
)
def test_run_rejects_unknown_product_or_missing_output_dir(arguments):
    with pytest.raises(SystemExit):
        command_line.main(["run", *arguments, "--source", "."])


def test_sql_reads_published_tables_and_builds_others_outside_warehouse(
    spark, sources, settings, warehouse
):
    source_dir = sources(
        job_master=[job("J")],
        gl_txn=[
            make_active_row(job="J", debit=5),
            make_active_row(job="other", debit=7),
        ],
    )
    warehouse.publish(
        "prepared/revenue_model", spark.sql("SELECT 'J' AS job, 9 AS jtd_revenue")
    )
    query = """
        SELECT description, debit, jtd_revenue
        FROM job_master JOIN GL_COMPANY_LINES USING (job) JOIN revenue_model USING (job)"""
    assert collect_sorted_tuples(sql(spark, source_dir, query, settings)) == [
        ("Roof", 5, 9)
    ]
    assert not warehouse.table("prepared/gl_company_lines").exists()


def test_lookup_and_diff_require_only_published_tables(
    spark, sources, settings, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    gl_rows = [
        make_active_row(job=job_number, transaction_desc=f"line of {job_number}")
        for job_number in ("J", "K")
    ]
    update_posting_store(get_posting_store(spark, settings), sources(gl_txn=gl_rows))
    command_line.main(["lookup", "job", "J", "--output", settings.output_dir])
    assert re.findall(r"line of \w", capsys.readouterr().out) == ["line of J"]

    for amount in (1, 2, 2):
        warehouse.publish(
            "prepared/totals", spark.sql(f"SELECT 'J' AS job, {amount} AS amount")
        )
    diff_args = [
        "diff",
        "prepared/totals",
        "--key",
        "job",
        "--output",
        settings.output_dir,
        "--save",
        "changes",
    ]
    for version_args, expected in (
        ([], []),
        (["--old", "1"], [("J", "changed", 1, 1, "amount")]),
    ):
        command_line.main([*diff_args, *version_args])
        assert (
            collect_sorted_tuples(warehouse.table("reports/changes").read()) == expected
        )
    with pytest.raises(ValueError, match="3 versions"):
        command_line.main([*diff_args, "--new", "1"])
