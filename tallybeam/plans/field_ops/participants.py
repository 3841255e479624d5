"""Job participants: internal staff and external companies such as insurers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.text import concat_ws_strict
from tallybeam.operators.documents import (
    Fields,
    extract_json_fields,
    flatten,
    identifier,
    items,
    person,
    text,
)
from tallybeam.operators.reshape import pivot_fixed
from tallybeam.plans.field_ops.job_records import (
    get_current_job_records,
    get_job_numbers,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.feeds import (
    explode_latest_items,
    get_feed_versions,
    get_latest_non_empty,
)
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import export

STAFF_FIELDS = {
    "participant_id": identifier("ID"),
    "first_name": text("PersonName.FirstName"),
    "last_name": text("PersonName.LastName"),
    "participant_role": text("Type"),
}
COMPANY_FIELDS = {
    "company_id": identifier("CompanyDetails.CompanyID"),
    "company_name": text("CompanyDetails.CompanyName"),
}

# Maps each output column to its role name in the field-operations system.
ROLES = {
    "accounting": "Accounting",
    "supervisor": "Supervisor",
    "general_manager": "General Manager",
    "program_coordinator": "Program Coordinator",
    "quality_control": "QualityControl",
    "estimator": "Estimator",
    "coordinator": "Coordinator",
    "marketing": "Marketing",
    "business_manager": "Business Manager",
    "received_by": "ReceivedBy",
    "rss": "RSS",
    "remote_estimating": "Remote Estimating",
    "operations_manager": "Operations Manager",
    "operations_manager_short": "Ops. Manager",
}


def get_staff_members(ops_feed: DataFrame) -> DataFrame:
    return explode_latest_items(
        ops_feed, "internal_participants", "job_id", "participants", STAFF_FIELDS
    ).select(
        "job_id",
        "participant_id",
        "first_name",
        "last_name",
        concat_ws_strict(" ", "first_name", "last_name").alias("participant_name"),
        "participant_role",
    )


def pivot_staff_by_role(ops_feed: DataFrame) -> DataFrame:
    """Pivot staff to one row per job and one column per role. For shared roles, keep the name that sorts last."""
    return (
        pivot_fixed(
            get_staff_members(ops_feed),
            ["job_id"],
            "participant_role",
            "participant_name",
            F.max,
            ROLES,
        )
        .withColumn(
            "operations_manager",
            F.coalesce("operations_manager", "operations_manager_short"),
        )
        .drop("operations_manager_short")
    )


def get_staff_by_job_number(
    staff_by_role: DataFrame, records: DataFrame, trim_numbers: bool = False
) -> DataFrame:
    """Join job numbers onto ``pivot_staff_by_role`` output, giving one row per job ID and job number.

    ``trim_numbers`` enables the legacy format, which trims job numbers and drops jobs without one.
    """
    if trim_numbers:
        records = records.withColumn("job_number", F.trim("job_number")).dropna(
            subset="job_number"
        )
    staff_with_job_numbers = staff_by_role.join(
        get_job_numbers(records), "job_id", "inner" if trim_numbers else "left"
    )
    return staff_with_job_numbers.select(
        "job_id", "job_number", *staff_by_role.drop("job_id").columns
    )


def get_external_participants(
    ops_feed: DataFrame, company_fields: Fields, contact_fields: Fields
) -> tuple[DataFrame, DataFrame]:
    """Return each job's external companies and contacts, with the requested fields.

    The feed stores them in separate arrays. A company and its contact share the same ``job_id``, array
    ``position`` and ``relation``. The payload is parsed once and materialized for both outputs.
    """
    relation_fields = {"relation": text("RelationshipType")}
    array_fields = {
        "company_relations": {**relation_fields, **company_fields},
        "individual_relations": {**relation_fields, **contact_fields},
    }
    fields = {
        "bill_to_type": text("bill_to_type"),
        **{
            name: items(name, item_fields) for name, item_fields in array_fields.items()
        },
    }
    parsed = materialize(
        extract_json_fields(
            get_feed_versions(ops_feed, "external_participants", "job_id"),
            "payload",
            fields,
        )
    )

    def explode_participants(array_col: str, *header_columns: str) -> DataFrame:
        latest = get_latest_non_empty(
            parsed.select("job_id", "modified", *header_columns, array_col),
            "job_id",
            array_col,
        )
        return flatten(latest, array_col, array_fields[array_col], "position")

    return explode_participants(
        "company_relations", "bill_to_type"
    ), explode_participants("individual_relations")


def get_first_external_participants(ops_feed: DataFrame) -> DataFrame:
    """Return each job's first listed company, with the first listed contact if their ``relation`` matches."""
    companies, contacts = (
        participants.where(F.col("position") == 0).drop("position").distinct()
        for participants in get_external_participants(
            ops_feed,
            {**COMPANY_FIELDS, "relationship_type": text("RelationshipTypeName")},
            {"contact_name": person("IndividualDetails.PersonName")},
        )
    )
    is_tpa = F.col("relationship_type") == "TPA"
    return (
        companies.join(contacts, ["job_id", "relation"], "left")
        .drop("relation")
        .distinct()
        .withColumns(
            {
                "tpa_role": F.when(is_tpa, F.col("relationship_type")),
                "tpa_company_name": F.when(is_tpa, F.col("company_name")),
            }
        )
    )


def internal_participants(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export each job's current staff to the CRM, one row per person and role."""
    staff = get_staff_members(read_source(spark, source_dir, "ops_feed"))
    return export("crm/internal_participants", staff, settings)


def participants_pivot(
    spark: SparkSession, source_dir: str, trim_numbers: bool = False
) -> DataFrame:
    """Return each job's staff with one column per role."""
    ops_feed = read_source(spark, source_dir, "ops_feed")
    return get_staff_by_job_number(
        pivot_staff_by_role(ops_feed), get_current_job_records(ops_feed), trim_numbers
    )


def external_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each job's first external company, its contact and any third-party administrator (TPA)."""
    return get_first_external_participants(read_source(spark, source_dir, "ops_feed"))
