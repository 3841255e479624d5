from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallybeam import Settings
from tallybeam.plans.jobs.cost_rates import estimated_cost_rate
from tallybeam.plans.jobs.history import (
    job_snapshot_last_sunday,
    weekly_backlog_history,
)
from tallybeam.plans.jobs.job_tables import job_data
from tallybeam.plans.jobs.master import job_rebuild_matching
from tests.frames import collect_sorted_tuples
from tests.plans.rows import make_document, job


def test_cost_rate_uses_first_matching_rule(spark, sources):
    def make_band(band_id, mapping, rate, lower_limit=None, upper_limit=None):
        lookup_keys = {
            "division": "99-10",
            "type_number": "02",
            "lower_limit": lower_limit,
            "upper_limit": upper_limit,
        }
        return {
            "band_id": band_id,
            "mapping": mapping,
            "rate": Decimal(rate),
            **lookup_keys,
        }

    daily_entry_fields = {"daily_entry_control": "Require Daily Entry"}
    cases = {
        "24-02-override": ({"estimated_cost_override": Decimal("0.77")}, "0.77"),
        "23-02-old-own-sheet": ({"dbid": "CEDAR"}, "0.4"),
        "23-02-division": ({"estimated_cost_override": 0}, "0.1"),
        "24-02-on-the-edge": ({}, "0.2"),
        "24-02-above-the-edge": (
            {"co_request_contract_changes": Decimal("0.01")},
            "0.3",
        ),
        "24-02-normal": ({"dbid": "CEDAR"}, "0.5"),
        "24-02-prevailing": ({"dbid": "CEDAR", **daily_entry_fields}, "0.6"),
        "24-03-unlisted": ({}, None),
    }
    source_dir = sources(
        job_master=[
            job(
                job_number,
                revised_contract_amount=100,
                cost_account_prefix="99-10",
                **overrides
            )
            for job_number, (overrides, _) in cases.items()
        ],
        cost_rate_bands=[
            make_band(1, "division", "0.1"),
            make_band(3, "general", "0.3", 100, 200),
            make_band(2, "general", "0.2", 0, 100),
            make_band(4, "normal", "0.5", 0, 200),
            make_band(5, "prevailing", "0.6"),
        ],
    )
    rates = dict(
        collect_sorted_tuples(
            estimated_cost_rate(spark, source_dir), "job", "cost_rate"
        )
    )
    assert rates == {
        job_number: rate and Decimal(rate) for job_number, (_, rate) in cases.items()
    }


def test_emergency_job_converts_when_active_rebuild_has_matching_number(spark, sources):
    master_rows = [
        job("24-02-11111", job_type="02"),
        job("24-04-11111", job_type="04", dbid="BIRCH"),
        job("25-02-11111", job_type="02"),
        job("25-04-11111", job_type="04", active=False),
    ]
    assert collect_sorted_tuples(
        job_rebuild_matching(spark, sources(job_master=master_rows)),
        "job",
        "rebuild_conversion",
    ) == [
        ("24-02-11111", "Converted"),
        ("24-04-11111", "n/a"),
        ("25-02-11111", "Not Converted"),
    ]


def test_job_data_deduplicates_documents_and_keeps_one_row_per_carrier(spark, sources):
    def make_relation_document(relationship_type, company_name):
        relation = {
            "RelationshipTypeName": relationship_type,
            "CompanyDetails": {"CompanyName": company_name},
        }
        return make_document(
            "external_participants", 1, {"company_relations": [relation]}
        )

    job_detail = make_document(
        "job_detail", 1, {"job_info": {"JobNumber": "J", "DateAdded": "2025-01-01"}}
    )
    feed = [
        job_detail,
        make_relation_document("InsuranceCompany", "North"),
        make_relation_document("InsuranceCompany", "South"),
        make_relation_document("TPA", "Agent"),
    ]
    jobs_df = job_data(
        spark, sources(job_master=[job("J"), job("K")], ops_feed=feed * 3)
    )
    assert collect_sorted_tuples(
        jobs_df, "job", "carrier_name", "tpa_company_name"
    ) == [
        ("J", "North", "Agent"),
        ("J", "South", "Agent"),
        ("K", None, None),
    ]


def test_backlog_counts_version_on_each_sunday_in_validity_interval(spark, sources):
    versions = [
        job(
            "A",
            valid_from=datetime(2025, 9, 21),
            valid_to=datetime(2025, 9, 28),
            revised_contract_amount=10,
        ),
        job(
            "B",
            valid_from=datetime(2025, 9, 29),
            valid_to=datetime(2025, 10, 4),
            revised_contract_amount=99,
        ),
        job(
            "C",
            valid_from=datetime(2025, 10, 5, 0, 0, 1),
            revised_contract_amount=7,
            jtd_work_billed=2,
        ),
    ]
    assert collect_sorted_tuples(
        weekly_backlog_history(spark, sources(job_master=versions)),
        "sunday",
        "job_count",
        "backlog",
    ) == [
        (date(2025, 9, 21), 1, 10),
        (date(2025, 9, 28), 1, 10),
        (date(2025, 10, 12), 1, 5),
    ]


def test_latest_backlog_week_matches_sunday_snapshot(spark, sample_dir):
    sunday_settings = Settings(as_of=date(2024, 6, 9))
    snapshot_totals_df = job_snapshot_last_sunday(
        spark, sample_dir, sunday_settings
    ).agg(F.count("*"), F.sum("total_contract"))
    weekly_totals_df = (
        weekly_backlog_history(spark, sample_dir, sunday_settings)
        .groupBy("sunday")
        .sum("job_count", "total_contract")
    )
    assert collect_sorted_tuples(weekly_totals_df)[-1] == (
        date(2024, 6, 2),
        *snapshot_totals_df.first(),
    )
