from datetime import date, datetime

import pytest
from tallybeam.streaming.documents import stream_ops_latest_upsert
from tallybeam.streaming.job_cost import stream_job_cost_totals
from tallybeam.streaming.ledger import stream_ledger_balances
from tallybeam.streaming.payroll import stream_payroll_file_ingest
from tests.frames import collect_sorted_tuples
from tests.made_up_sources import write_source_file
from tests.plans.rows import make_document, ledger_entry, make_posting, make_sheet_lines
from tests.untouched import left_alone


def test_late_entry_restates_later_months_and_skips_earlier_partitions(
    spark, tmp_path, settings, warehouse
):
    source_path = tmp_path / "ledger_entry.parquet"
    write_source_file(
        source_path / "1.parquet",
        "ledger_entry",
        [ledger_entry(datetime(2025, month, 9), 10) for month in (1, 3)],
    )
    stream_ledger_balances(spark, str(tmp_path), settings)
    write_source_file(
        source_path / "2.parquet",
        "ledger_entry",
        [ledger_entry(datetime(2025, 2, 9), 5)],
    )

    with left_alone(warehouse.table("prepared/balance_sheet"), "202501"):
        balances_df = stream_ledger_balances(spark, str(tmp_path), settings)
    restated = [(date(2025, 2, 1), 15), (date(2025, 3, 1), 25)]
    assert collect_sorted_tuples(balances_df, "period_first_day", "ending_amount") == [
        (date(2025, 1, 1), 10),
        *restated,
    ]


def test_single_month_batch_does_not_read_or_rewrite_other_partitions(
    spark, tmp_path, settings, warehouse
):
    source_path = tmp_path / "job_cost_txn.parquet"
    january, march, extra_march = (
        make_posting("J", "AP cost", date(2025, month, 9), 10) for month in (1, 3, 3)
    )
    write_source_file(source_path / "1.parquet", "job_cost_txn", [january, march])
    stream_job_cost_totals(spark, str(tmp_path), settings)
    write_source_file(source_path / "2.parquet", "job_cost_txn", [extra_march])
    with left_alone(warehouse.table("prepared/job_cost_totals"), "202501"):
        totals_df = stream_job_cost_totals(spark, str(tmp_path), settings)
    assert collect_sorted_tuples(totals_df, "month_start", "cost") == [
        (date(2025, 1, 1), 10),
        (date(2025, 3, 1), 20),
    ]


def test_upsert_skips_partitions_for_other_feeds_and_id_ranges(
    spark, tmp_path, settings, warehouse
):
    source_path = tmp_path / "ops_feed.parquet"
    latest_table = warehouse.table("raw/ops_latest")
    keys = [
        ("job_dates", 1),
        ("job_detail", 1),
        ("job_detail", 70_000),
        ("job_detail", 70_001),
    ]
    *initial_docs, new_doc = (
        make_document(feed, entity_id, {}) for feed, entity_id in keys
    )
    write_source_file(source_path / "1.parquet", "ops_feed", initial_docs)
    stream_ops_latest_upsert(spark, str(tmp_path), settings)
    write_source_file(source_path / "2.parquet", "ops_feed", [new_doc])
    with left_alone(latest_table, "job_dates-0"), left_alone(
        latest_table, "job_detail-0"
    ):
        documents_df = stream_ops_latest_upsert(spark, str(tmp_path), settings)
    assert collect_sorted_tuples(documents_df, "feed", "entity_id") == keys


def test_upsert_finds_target_partitions_in_one_scan_per_batch(
    spark, tmp_path, settings, monkeypatch
):
    for entity_id in (1, 2, 300):
        file = tmp_path / "ops_feed.parquet" / f"{entity_id}.parquet"
        write_source_file(
            file, "ops_feed", [make_document("job_detail", entity_id, {})]
        )
    dataframe_cls = type(spark.range(0))
    plans = []
    original_collect = dataframe_cls.collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", record_plan_and_collect)
    assert collect_sorted_tuples(
        stream_ops_latest_upsert(spark, str(tmp_path), settings), "entity_id"
    ) == [(1,), (2,), (300,)]
    assert sum("InMemoryTableScan" in plan for plan in plans) == 3


def test_upsert_handles_duplicates_null_keys_and_null_payloads_without_data_loss(
    spark, tmp_path, settings
):
    valid_doc = make_document("job_detail", 1, {})
    null_key_docs = [{**valid_doc, "entity_id": None}, {**valid_doc, "feed": None}]
    batches = [
        [{**valid_doc, "payload": None}],
        [valid_doc, *null_key_docs] * 2,
        [],
        [valid_doc, make_document("job_detail", 2**40, {})],
    ]
    for batch_index, batch in enumerate(batches):
        write_source_file(
            tmp_path / "ops_feed.parquet" / f"{batch_index}.parquet", "ops_feed", batch
        )
        documents_df = stream_ops_latest_upsert(spark, str(tmp_path), settings)
    expected_keys = [
        ("job_detail", 1),
        ("job_detail", 2**40),
        ("job_detail", None),
        (None, 1),
    ]
    assert collect_sorted_tuples(documents_df, "feed", "entity_id") == expected_keys


def test_payroll_replay_preserves_embedded_line_breaks(
    spark, sources, settings, warehouse
):
    # Synthetic payroll line.
    line = 'Z1,A,2025-01-06,REG,8,1,8,"99-10F/L10/25-01\r\n10000","one\ntwo 100%0A"'
    source_dir = sources(sheet_lines=make_sheet_lines("payroll", "january.csv", line))
    assert collect_sorted_tuples(
        stream_payroll_file_ingest(spark, source_dir, settings), "job_number"
    ) == [("25-01\r\n1000",)]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("raw/payroll_lines")), "comments"
    ) == [("one\ntwo 100%0A",)]


def test_stale_and_invalid_records_do_not_overwrite_current_document(
    spark, tmp_path, settings, warehouse, stopping
):
    source_path = tmp_path / "ops_feed.parquet"
    stale_doc, current_doc, newer_doc = (
        make_document("job_detail", 1, {"v": day}, datetime(2025, 1, day))
        for day in (1, 2, 3)
    )
    # Intentionally invalid records: malformed JSON, a null payload and a null timestamp.
    invalid_docs = [
        *(
            {**newer_doc, "payload": payload}
            for payload in ('{"v": ', '{"v":2},"x":1', None)
        ),
        {**newer_doc, "modified": None},
    ]
    write_source_file(source_path / "1.parquet", "ops_feed", [current_doc])
    stream_ops_latest_upsert(spark, str(tmp_path), settings)
    write_source_file(source_path / "2.parquet", "ops_feed", [stale_doc, *invalid_docs])
    with stopping("raw/ops_latest", version=2, committed=False):
        stream_ops_latest_upsert(spark, str(tmp_path), settings)

    assert collect_sorted_tuples(
        stream_ops_latest_upsert(spark, str(tmp_path), settings), "payload"
    ) == [(current_doc["payload"],)]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("rejected/ops_feed")), "reason"
    ) == [
        ("no payload",),
        ("no version time",),
        ("payload is not a JSON object",),
        ("payload is not a JSON object",),
    ]


def test_payroll_files_are_ingested_exactly_once_on_arrival(
    spark, tmp_path, settings, warehouse
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest():
        weekly_df = stream_payroll_file_ingest(
            spark, str(tmp_path), settings, landing_dir=str(landing_dir)
        )
        return collect_sorted_tuples(
            weekly_df,
            "job_number",
            "employee_type",
            "week_start",
            "hours",
            "line_count",
        )

    assert ingest() == []
    # Synthetic payroll files; the second contains a late-arriving January record.
    (landing_dir / "january.csv").write_text(
        "Z1,A,2025-01-06,REG,8,1,8,99-10F/L10/25-01-10000.,\nnot a payroll line\n"
    )
    assert ingest() == [("25-01-10000", "Field", date(2025, 1, 6), 8, 1)]
    (landing_dir / "march.csv").write_text(
        "Z1,A,2025-01-12,REG,2,1,2,99-10F/L10/25-01-10000.,\r\n"
    )
    assert ingest() == ingest() == [("25-01-10000", "Field", date(2025, 1, 6), 10, 2)]
    ingested_files = collect_sorted_tuples(
        spark.read.parquet(warehouse.path("raw/payroll_lines")), "file_name"
    )
    assert ingested_files == [("january.csv",), ("march.csv",)]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("rejected/payroll_lines")),
        "file_name",
        "content",
    ) == [("january.csv", "not a payroll line")]


def test_raises_when_replayed_file_has_changed(spark, sources, settings):
    entries = [ledger_entry(datetime(2025, 1, 1), amount) for amount in (1, 2)]
    stream_ledger_balances(spark, sources(ledger_entry=entries[:1]), settings)
    with pytest.raises(RuntimeError, match="has changed"):
        stream_ledger_balances(spark, sources(ledger_entry=entries), settings)


def test_raises_when_existing_table_has_no_checkpoint(
    spark, sources, settings, warehouse
):
    warehouse.table("prepared/balance_sheet").replace(spark.range(1), position=7)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        stream_ledger_balances(spark, sources(), settings)
