from datetime import datetime

import pytest
from tallybeam.plans.field_ops.conversion import job_detail_prepared
from tallybeam.plans.field_ops.job_records import ops_job_number_lookup
from tallybeam.plans.field_ops.participants import participants_pivot
from tallybeam.plans.field_ops.summary_history import summary_history_merge
from tests.frames import collect_sorted_tuples
from tests.made_up_sources import write_source_file
from tests.plans.rows import make_document
from tests.untouched import left_alone, unreadable


def make_job_number_document(job_id, job_number, day=1):
    return make_document(
        "job_detail",
        job_id,
        {"job_info": {"JobNumber": job_number}},
        day and datetime(2025, 1, day),
    )


def test_job_number_resolves_to_max_job_id_across_all_versions(spark, sources):
    feed = [
        make_job_number_document(1, "A", day=9),
        make_job_number_document(2, "A", day=1),
        make_job_number_document(2, "B", day=2),
        make_job_number_document(3, "C"),
        make_job_number_document(4, "C", day=None),
        make_job_number_document(5, None),
        make_job_number_document(6, None),
    ]
    assert collect_sorted_tuples(
        ops_job_number_lookup(spark, sources(ops_feed=feed))
    ) == [(2, "B"), (6, None)]


def test_legacy_pivot_trims_job_numbers_and_drops_nulls(spark, sources):
    manager_payload = {
        "participants": [
            {"PersonName": {"FirstName": "A", "LastName": "B"}, "Type": "Ops. Manager"}
        ]
    }
    source_dir = sources(
        ops_feed=[
            make_job_number_document(1, " J "),
            *(
                make_document("internal_participants", job_id, manager_payload)
                for job_id in (1, 2)
            ),
        ]
    )
    columns = ("job_number", "operations_manager")
    assert collect_sorted_tuples(participants_pivot(spark, source_dir), *columns) == [
        (" J ", "A B"),
        (None, "A B"),
    ]
    assert collect_sorted_tuples(
        participants_pivot(spark, source_dir, trim_numbers=True), *columns
    ) == [("J", "A B")]


def test_only_won_emergency_jobs_are_potential_conversions(spark, sources):
    emergency = {"Division": "Emergency Services"}
    rebuild = {"Division": "Rebuild"}
    in_progress = {"Status": "Work in Progress"}
    closed = {"Status": "Closed"}
    jobs = {
        1: {**rebuild, **in_progress},
        2: {**emergency, **in_progress, "AssociatedJobID": 1},
        3: {
            **emergency,
            **closed,
            "AssociatedJobID": 1,
            "ProviderReasonForClosing": "Completed – Paid in Full ",
        },
        4: {**emergency, **closed, "AssociatedJobID": 1},
        5: {**emergency, **closed, "ProviderReasonForClosing": "Internal Error"},
        6: {**emergency, **in_progress, "JobNumber": "-PAS6"},
        7: {**emergency, "Status": "Pending Sales"},
    }
    completion_payload = {
        "dates": [{"DateName": "Date of Majority Completion", "Value": "2025-01-01"}]
    }
    feed = [make_document("job_dates", job_id, completion_payload) for job_id in jobs]
    feed += [
        make_document(
            "job_detail", job_id, {"job_info": {"JobNumber": str(job_id), **job_info}}
        )
        for job_id, job_info in jobs.items()
    ]
    prepared_df = job_detail_prepared(spark, sources(ops_feed=feed))
    assert collect_sorted_tuples(
        prepared_df.where("potential_conversion = 1"), "job_id", "rebuild_conversion"
    ) == [(2, 1), (3, 1), (4, None)]


@pytest.mark.parametrize("committed", [False, True])
def test_late_arriving_version_splits_validity_interval_after_restart(
    spark, sources, settings, stopping, committed
):
    def make_summary(day, estimate, synced_year):
        return make_document(
            "accounting_summary",
            1,
            {"total_estimates": estimate},
            datetime(2023, 1, day),
            datetime(synced_year, 6, 1),
        )

    source_dir = sources(
        ops_feed=[
            make_summary(1, 100, 2023),
            make_summary(9, 100, 2023),
            make_summary(5, 200, 2024),
        ]
    )
    with stopping("prepared/summary_history", version=2, committed=committed):
        summary_history_merge(spark, source_dir, settings)
    history_df = summary_history_merge(spark, source_dir, settings)
    assert collect_sorted_tuples(
        history_df, "valid_from", "valid_to", "active", "total_estimates"
    ) == [
        (datetime(2023, 1, 1), datetime(2023, 1, 4, 23, 59, 59, 999_000), False, 100),
        (datetime(2023, 1, 5), datetime(2023, 1, 8, 23, 59, 59, 999_000), False, 200),
        (datetime(2023, 1, 9), datetime(9999, 12, 31, 23, 59, 59, 999_000), True, 100),
    ]


def test_merges_late_arriving_summary_with_old_sync_time(
    spark, tmp_path, settings, warehouse
):
    first_path, second_path = (
        tmp_path / "ops_feed.parquet" / name for name in ("1.parquet", "2.parquet")
    )
    write_source_file(
        first_path,
        "ops_feed",
        [make_document("accounting_summary", 1, {"total_estimates": 5})],
    )
    summary_history_merge(spark, str(tmp_path), settings)
    same_sync_document = make_document(
        "accounting_summary", 70_000, {"total_estimates": 6}
    )
    write_source_file(
        second_path,
        "ops_feed",
        [
            same_sync_document,
            {**same_sync_document, "entity_id": 70_001, "synced": datetime(2020, 1, 1)},
        ],
    )
    with left_alone(warehouse.table("prepared/summary_history"), "0"), unreadable(
        first_path
    ):
        history_df = summary_history_merge(spark, str(tmp_path), settings)
    assert collect_sorted_tuples(history_df, "job_id", "total_estimates") == [
        (1, 5),
        (70_000, 6),
        (70_001, 6),
    ]
