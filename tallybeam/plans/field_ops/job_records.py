"""The current record and private customer of each field-operations job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import job_division, job_type_number
from tallybeam.functions.text import title_case
from tallybeam.operators.documents import (
    day,
    extract_json_fields,
    flatten,
    identifier,
    items,
    joined,
    person,
    text,
)
from tallybeam.operators.joins import skew_join
from tallybeam.operators.versions import semi_join_latest_version, get_latest_versions
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.feeds import get_feed_versions, get_latest_non_empty
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import Warehouse

_FEED = "job_detail"
_JOB_DATES = {
    "date_added": day("job_info.DateAdded"),
    "last_update": day("job_info.DateLastUpdate"),
}

JOB_FIELDS = {
    "job_number": text("job_info.JobNumber"),
    "job_name": text("job_info.JobName"),
    "associated_job_id": identifier("job_info.AssociatedJobID"),
    "job_type": text("job_info.Division"),
    "status": text("job_info.Status"),
    "close_reason": text("job_info.ProviderReasonForClosing"),
    **_JOB_DATES,
    "franchisee_id": identifier("franchisee_info.FranchiseeID"),
    "location_id": identifier("job_info.LocationID"),
    "claim_number": text("policy_claim_information.ClaimNumber"),
    "loss_type": text("policy_claim_information.LossType"),
    "provider_loss_category": text("policy_claim_information.ProviderLossCategory"),
    "referral_category": text("job_referral_details.ReferralCategory"),
    "referred_by": person("job_referral_details.SourceIndividual.PersonName"),
    "loss_address": joined(
        "loss_contact_info.Address",
        ", ",
        "AddressLine1",
        "City",
        "StateProvince",
        "PostalCode",
    ),
}
CONTACT_FIELDS = {
    "address_line1": text("Address.AddressLine1"),
    "address_line2": text("Address.AddressLine2"),
    "city": text("Address.City"),
    "state_province": text("Address.StateProvince"),
}
CUSTOMER_FIELDS = {
    **_JOB_DATES,
    "individual_id": identifier("customer.IndividualDetails.IndividualID"),
    "first_name": text("customer.IndividualDetails.PersonName.FirstName"),
    "last_name": text("customer.IndividualDetails.PersonName.LastName"),
    "contacts": items("customer.IndividualDetails.ContactsDetails", CONTACT_FIELDS),
}


def _extract_job_records(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    latest_by_job_number = get_latest_versions(
        parsed, ["job_number"], "job_id", "modified"
    )
    return (
        semi_join_latest_version(latest_by_job_number, versions, ["job_id"], "modified")
        .select("job_id", *JOB_FIELDS)
        .withColumns(
            {
                "last_update": F.coalesce("last_update", "date_added"),
                "division": job_division("job_number"),
                "job_type_number": job_type_number("job_number"),
            }
        )
    )


def _extract_customers(parsed: DataFrame) -> DataFrame:
    contacts = flatten(
        get_latest_non_empty(parsed, "job_id", "contacts"), "contacts", CONTACT_FIELDS
    )
    return contacts.select(
        "job_id",
        F.coalesce("last_update", "date_added").alias("last_update"),
        "individual_id",
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        *CONTACT_FIELDS,
    ).distinct()


def get_current_job_records(ops_feed: DataFrame) -> DataFrame:
    """Return the latest version of each job, deduplicated by job number.

    A job number is sometimes re-entered under a new job ID. It then resolves to the highest ID that has
    used it in any version.
    """
    versions = get_feed_versions(ops_feed, _FEED, "job_id")
    return _extract_job_records(
        extract_json_fields(versions, "payload", JOB_FIELDS), versions
    )


def get_private_customers(ops_feed: DataFrame) -> DataFrame:
    """Return one row per distinct contact address of each job's customer."""
    return _extract_customers(
        extract_json_fields(
            get_feed_versions(ops_feed, _FEED, "job_id"), "payload", CUSTOMER_FIELDS
        )
    )


def job_details(ops_feed: DataFrame) -> DataFrame:
    """Return ``get_current_job_records`` rows joined to their ``get_private_customers`` rows on ``job_id``.

    The two sides may come from different versions. JSON parsing dominates their cost, so it is done once for both.
    """
    parsed = materialize(
        extract_json_fields(
            get_feed_versions(ops_feed, _FEED, "job_id"),
            "payload",
            {**JOB_FIELDS, **CUSTOMER_FIELDS},
        )
    )
    customers = _extract_customers(parsed).select(
        "job_id", "first_name", "last_name", "city"
    )
    return skew_join(_extract_job_records(parsed, parsed), customers, "job_id")


def get_job_numbers(records: DataFrame) -> DataFrame:
    return records.select("job_id", "job_number").distinct()


def ops_job_detail(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the current field-operations record for each job number, and the ID-to-number lookup."""
    warehouse = Warehouse(spark, settings)
    details = warehouse.publish(
        "raw/ops_job_detail", job_details(read_source(spark, source_dir, "ops_feed"))
    )
    warehouse.publish("raw/ops_job_number_lookup", get_job_numbers(details))
    return details


def ops_job_number_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the job ID-to-number lookup used to join other field-operations feeds to accounting."""
    return get_job_numbers(
        get_current_job_records(read_source(spark, source_dir, "ops_feed"))
    )


def ops_job_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the private customer of each field-operations job, with their contact addresses."""
    return get_private_customers(read_source(spark, source_dir, "ops_feed"))
