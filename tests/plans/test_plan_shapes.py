"""Tests for query plan properties that affect scalability but are not visible in results on small datasets."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tallybeam.catalog import products
from tallybeam.plans.field_ops.schema_drift import profile_json_paths
from tests.comparison import assert_same_rows
from tests.frames import executed_plan, create_df, scan_metric, collect_sorted_tuples
from tests.plans.rows import make_document


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda name: executed_plan(products()[name](spark, sample_dir))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    vendor_plan = plan_of("job_vendor_lists")
    assert (
        "Not(EqualTo(deleted,true)), Not(StringEndsWith(cost_code,-000))" in vendor_plan
    )
    assert (
        "ReadSchema: struct<job:string,cost_code:string,vendor:string,deleted:boolean>"
        in vendor_plan
    )
    assert "books_invoice:struct<linked_txn:string>>" in plan_of(
        "books_linked_payments"
    )


@pytest.mark.parametrize(
    "name",
    [
        "earned_revenue",
        "ledger_month_spine",
        "weekly_backlog_history",
        "estimated_cost_rate",
        "billings_with_unposted_cost",
        "cost_rate_band_audit",
    ],
)
def test_range_lookups_and_date_spines_avoid_cross_joins_and_broadcasts(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan_of(name))


def test_year_filter_on_published_postings_prunes_partitions(
    spark, sample_dir, settings, warehouse
):
    postings_df = products()["job_cost_lines"](spark, sample_dir, settings)
    table = warehouse.table("raw/job_cost_lines")
    partition_df = table.read_partitioned().where("part = '2024'")
    assert scan_metric(partition_df, "numFiles") == len(
        table.read(["2024"]).inputFiles()
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*part#\d+ = 2024", executed_plan(partition_df)
    )
    assert_same_rows(
        partition_df.drop("part"), postings_df.where("year(accounting_date) = 2024")
    )


def test_job_documents_are_parsed_once(plan_of):
    assert plan_of("ops_job_number_lookup").count("from_json") == 1


@pytest.mark.parametrize(
    ("name", "source", "scans", "parses"),
    [
        ("cost_timeline", "job_cost_txn", 1, 0),
        ("revenue_model", "job_cost_txn", 1, 0),
        ("earned_vs_booked_revenue", "job_cost_txn", 2, 0),
        ("current_headcount", "sheet_lines", 1, 1),
        ("books_aging_sheet", "sheet_lines", 1, 1),
        ("crm_external_participants", "ops_feed", 1, 1),
        # One scan for each of the four feeds, plus one for job document versions that skips the payload column.
        ("job_data", "ops_feed", 5, 4),
    ],
)
def test_sources_are_not_redundantly_scanned_or_parsed(
    plan_of, monkeypatch, name, source, scans, parses
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(plan_of(name))
    plan_lines = "\n".join(plans).splitlines()
    assert (
        sum(
            "FileScan parquet" in line and f"{source}.parquet" in line
            for line in plan_lines
        )
        == scans
    )
    assert (
        sum("from_json" in line or "from_csv" in line for line in plan_lines) == parses
    )


@pytest.mark.parametrize(
    "name", ["cost_timeline", "contract_timeline", "earned_revenue"]
)
def test_largest_job_does_not_cause_partition_skew(spark, sample_dir, configure, name):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assignments_pdf = (
        products()[name](spark, sample_dir)
        .selectExpr("job", "spark_partition_id() AS task")
        .toPandas()
    )
    partition_ids = assignments_pdf[
        assignments_pdf.job == assignments_pdf.job.mode()[0]
    ].task
    assert partition_ids.value_counts(normalize=True).max() < 0.4


def test_json_profile_shuffles_one_row_per_group_per_task(spark, capsys):
    documents = [("summary", datetime(2025, 3, 9), '{"costs":[1,2]}')] * 500
    profile_df = profile_json_paths(
        create_df(
            spark, "feed string, synced timestamp_ntz, payload string", documents
        ).coalesce(1)
    )
    counts = {
        row.path: (row.value_count, row.document_count) for row in profile_df.collect()
    }
    assert counts == {"$": (500, 500), "$.costs": (500, 500), "$.costs[]": (1000, 500)}
    profile_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) == len(counts)


def test_schema_drift_materializes_only_aggregated_rows(spark, sources, monkeypatch):
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_rows(writer, path, **kwargs):
        original_write(writer, path, **kwargs)
        written_row_counts.append(spark.read.parquet(path).count())

    # Synthetic payloads: one with a duplicate key, one truncated and one null.
    payloads = ['{"costs":"none","costs":[1,2]}', '{"costs":', None]
    source_dir = sources(
        ops_feed=[
            {**make_document("summary", 1, {}), "payload": payload}
            for payload in payloads
        ]
        * 50
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    profile_df = products()["ops_feed_schema_drift"](spark, source_dir)
    assert collect_sorted_tuples(
        profile_df, "path", "json_type", "value_count", "document_count"
    ) == [
        ("$", "invalid", 100, 100),
        ("$", "object", 50, 50),
        ("$.costs", "array", 50, 50),
        ("$.costs[]", "number", 100, 50),
    ]
    assert written_row_counts == [4]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
