from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tallybeam import RevenueRules
from tallybeam.plans.revenue.ledger import LEDGER_TABLE, earned_revenue, revenue_model
from tallybeam.plans.revenue.refresh import revenue_incremental_refresh
from tests.comparison import assert_same_rows
from tests.frames import collect_sorted_tuples
from tests.made_up_sources import write_source_file
from tests.plans.rows import job, march, make_posting
from tests.untouched import left_alone, unreadable

HALF = Decimal("0.5")


def test_revenue_is_earned_in_proportion_to_cost(spark, sources):
    job_number = "25-03-10000"
    source_dir = sources(
        job_master=[job(job_number, estimated_cost_override=HALF)],
        job_cost_txn=[
            make_posting(job_number, "AP cost", march(1), 60),
            make_posting(job_number, "Scheduled value", march(2), 1000),
            make_posting(job_number, "PR cost", march(3), 190),
            make_posting(job_number, "Work billed", march(4), 700),
            make_posting(job_number, "Aprvd schdl val chng", march(5), 200),
            make_posting(job_number, "Percent complete", march(6), "0.70"),
            make_posting(job_number, "AP cost", date(2025, 10, 16), 999),
        ],
    )
    ledger_df = revenue_model(spark, source_dir)
    columns = (
        "event_type",
        "contract_value",
        "jtd_cost",
        "jtd_revenue",
        "incremental_revenue",
        "jtd_billed",
    )
    assert collect_sorted_tuples(ledger_df, "action_number", *columns) == [
        (1, "AP cost", 1200, 60, 120, 120, 0),
        (2, "Contract Value", 1000, 60, 120, 0, 0),
        (3, "PR cost", 1000, 250, 500, 380, 0),
        (4, "Work Billed", 1000, 250, 500, 0, 700),
        (5, "Contract Value", 1200, 250, 500, 0, 700),
        (6, "Percent Complete", 1200, 250, 840, 340, 700),
    ]
    assert set(
        collect_sorted_tuples(
            ledger_df, "latest_date", "latest_percent", "to_complete", "cost_overrun"
        )
    ) == {(march(6), 0.7, 1, 0)}


def test_completion_rule_boundaries(spark, sources):
    # Each job has a contract of 1000, an estimate of 500, and one cost posting on 31 March.
    cases = {
        "25-03-closed": ({"actual_complete_date": march(31)}, "1", "1000"),
        "25-02-lapsed": ({"revised_comp_date": march(17)}, "1", "1000"),
        "25-02-in-grace": ({"revised_comp_date": march(18)}, "1", "2"),
        "25-04-nearly": ({"revised_comp_date": march(10)}, "425", "1000"),
        "25-04-not-nearly": ({"revised_comp_date": march(10)}, "424.99", "849.98"),
        "25-04-in-grace": ({"revised_comp_date": march(11)}, "425", "850"),
        "25-03-used-up": ({}, "600", "1000"),
        "25-03-half-cent": (
            {"estimated_cost_override": Decimal("0.4")},
            "-0.01",
            "-0.03",
        ),
        "25-03-void": ({"description": "Roof VOID"}, "1", None),
    }
    source_dir = sources(
        job_master=[
            job(job_number, **{"estimated_cost_override": HALF, **overrides})
            for job_number, (overrides, _, _) in cases.items()
        ],
        job_cost_txn=[
            *(
                make_posting(job_number, "Scheduled value", march(1), 1000)
                for job_number in cases
            ),
            *(
                make_posting(job_number, "AP cost", march(31), cost)
                for job_number, (_, cost, _) in cases.items()
            ),
        ],
    )
    revenue_by_job = dict(
        collect_sorted_tuples(
            earned_revenue(spark, source_dir).where("event_type = 'AP cost'"),
            "job",
            "jtd_revenue",
        )
    )
    assert revenue_by_job == {
        job_number: Decimal(revenue)
        for job_number, (_, _, revenue) in cases.items()
        if revenue
    }


def test_rerun_with_different_settings_overwrites_table(
    spark, sample_dir, settings, warehouse
):
    ledger_df = revenue_model(spark, sample_dir, settings)
    job_totals_df = ledger_df.groupBy("job").agg(
        F.sum("incremental_revenue").alias("summed"),
        F.max_by("jtd_revenue", "action_number").alias("last"),
        F.bool_and(F.isnotnull("jtd_revenue")).alias("is_known"),
    )
    assert {
        summed == last
        for summed, last in collect_sorted_tuples(
            job_totals_df.where("is_known"), "summed", "last"
        )
    } == {True}

    most_active_job = (
        ledger_df.groupBy("job").count().orderBy(F.desc("count")).first().job
    )
    revenue_model(
        spark,
        sample_dir,
        replace(
            settings,
            as_of=date(2023, 6, 30),
            revenue=RevenueRules(excluded_jobs=(most_active_job,)),
        ),
    )
    expected_df = ledger_df.where(
        (F.col("job") != most_active_job)
        & (F.col("accounting_date") <= date(2023, 6, 30))
    )
    columns = ("job", "action_number", "jtd_revenue")
    assert_same_rows(
        warehouse.table(LEDGER_TABLE).read().select(*columns),
        expected_df.select(*columns),
    )


def test_incremental_refresh_rewrites_only_affected_jobs(
    spark, sources, settings, warehouse
):
    master_rows = [
        job(job_number, estimated_cost_override=HALF)
        for job_number in ("quiet", "back-dated", "withdrawn")
    ]
    unchanged, back_dated, to_delete = (
        make_posting(row["job"], "AP cost", march(9), 10) for row in master_rows
    )
    source_dir = sources(
        job_master=master_rows, job_cost_txn=[unchanged, back_dated, to_delete]
    )
    revenue_incremental_refresh(spark, source_dir, settings)

    later_sync = {"synced": datetime(2025, 4, 1)}
    changes = [
        make_posting("back-dated", "AP cost", march(1), 5, **later_sync),
        {**to_delete, "deleted": True, **later_sync},
    ]
    write_source_file(
        Path(source_dir, "job_cost_txn.parquet"),
        "job_cost_txn",
        [unchanged, back_dated, *changes],
    )
    with left_alone(warehouse.table(LEDGER_TABLE), "qu"):
        summary_df = revenue_incremental_refresh(spark, source_dir, settings)
    assert collect_sorted_tuples(summary_df, "job", "row_count", "jtd_cost") == [
        ("back-dated", 2, 15),
        ("quiet", 1, 10),
    ]


def test_refresh_after_date_and_master_change_skips_old_jobs_and_files(
    spark, tmp_path, settings, warehouse
):
    def write_source(name, *rows, file_name=""):
        write_source_file(tmp_path / f"{name}.parquet" / file_name, name, list(rows))

    old_job = job("20-A", estimated_cost_override=HALF)
    recent_job = job("25-A", estimated_cost_override=HALF)
    write_source(
        "job_cost_txn",
        make_posting("20-A", "AP cost", date(2020, 1, 1), 10),
        file_name="1.parquet",
    )
    write_source("job_master", old_job, recent_job)
    write_source("ap_history")
    write_source("cost_rate_bands")
    revenue_incremental_refresh(spark, str(tmp_path), settings)

    write_source(
        "job_cost_txn",
        make_posting("25-A", "AP cost", march(9), 20),
        file_name="2.parquet",
    )
    write_source(
        "job_master",
        old_job,
        {**recent_job, "size": 100, "estimated_start_date": march(1)},
    )
    with left_alone(warehouse.table(LEDGER_TABLE), "20"), unreadable(
        tmp_path / "job_cost_txn.parquet" / "1.parquet"
    ):
        summary_df = revenue_incremental_refresh(
            spark, str(tmp_path), replace(settings, as_of=date(2025, 10, 16))
        )
    assert collect_sorted_tuples(summary_df, "job", "jtd_cost", "jtd_revenue") == [
        ("20-A", 10, None),
        ("25-A", 20, 40),
    ]


def test_totals_beyond_64_bit_cents_are_exact(spark, sources):
    max_amount = "9999999999999999.99"
    txn_types = ["Scheduled value"] * 40 + ["AP cost"] * 10 + ["Work billed"] * 11
    source_dir = sources(
        job_master=[job("J", estimated_cost_override=HALF)],
        job_cost_txn=[
            make_posting("J", txn_type, march(1), max_amount) for txn_type in txn_types
        ],
    )
    latest_df = revenue_model(spark, source_dir).where("is_latest = 1")
    assert collect_sorted_tuples(
        latest_df, "contract_value", "jtd_cost", "jtd_revenue", "jtd_billed"
    ) == [tuple(multiplier * Decimal(max_amount) for multiplier in (40, 10, 20, 11))]


def test_advancing_as_of_date_includes_later_postings(spark, sources, settings):
    costs = [make_posting("J", "AP cost", march(day), 10) for day in (1, 9)]
    source_dir = sources(
        job_master=[job("J", estimated_cost_override=HALF)], job_cost_txn=costs
    )
    revenue_incremental_refresh(spark, source_dir, replace(settings, as_of=march(5)))
    assert collect_sorted_tuples(
        revenue_incremental_refresh(spark, source_dir, settings), "jtd_cost"
    ) == [(20,)]


def test_externally_written_ledger_is_rebuilt_in_one_commit(
    spark, sources, settings, warehouse
):
    costs = [
        make_posting("J", "AP cost", march(1), 10, synced=datetime(2025, month, 5))
        for month in (3, 9, 10)
    ]
    warehouse.publish(LEDGER_TABLE, spark.range(1))
    summary_df = revenue_incremental_refresh(
        spark, sources(job_master=[job("J")], job_cost_txn=costs), settings
    )
    assert (
        collect_sorted_tuples(summary_df, "jtd_cost") == [(30,)]
        and warehouse.table(LEDGER_TABLE).version() == 2
    )
