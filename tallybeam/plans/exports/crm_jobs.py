"""Export job and accounting data to the CRM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import coalesce_zero, sum_or_zero
from tallybeam.operators.documents import day, identifier, number, text
from tallybeam.operators.joins import salted_join
from tallybeam.operators.json_paths import flatten_json
from tallybeam.operators.versions import filter_current_versions, get_latest_versions
from tallybeam.plans.field_ops.participants import (
    COMPANY_FIELDS,
    get_external_participants,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.feeds import parse_latest_documents, get_feed_versions
from tallybeam.sources.tables import read_source, read_sources
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import Warehouse, export

JOB_FIELDS = {
    "job_number": text("job_info.JobNumber"),
    "job_name": text("job_info.JobName"),
    "associated_job_id": identifier("job_info.AssociatedJobID"),
    "status": text("job_info.Status"),
    "division": text("job_info.Division"),
    "date_added": day("job_info.DateAdded"),
    "date_last_update": day("job_info.DateLastUpdate"),
    "job_completion_percentage": number("job_info.JobCompletionPercentage"),
    "location_id": identifier("job_info.LocationID"),
    "loss_description": text("job_info.LossDescription"),
    "policy_holder_type": text("job_info.PolicyHolderType"),
    "provider_catastrophe_name": text("job_info.ProviderCatastropheName"),
    "provider_reason_for_closing": text("job_info.ProviderReasonForClosing"),
    "franchisee_id": identifier("franchisee_info.FranchiseeID"),
    "franchisee_name": text("franchisee_info.Name"),
    "date_of_loss": day("claim_info.DateOfLoss"),
    "dwelling_amount": number("claim_info.PolicyLimits.DwellingAmount"),
    "claim_number": text("policy_claim_information.ClaimNumber"),
    "loss_type": text("policy_claim_information.LossType"),
    "provider_loss_category": text("policy_claim_information.ProviderLossCategory"),
    "reported_by": text("policy_claim_information.ReportedBy"),
    "referral_category": text("job_referral_details.ReferralCategory"),
    "campaign_name": text("job_referral_details.SourceMarketingCampaign.CampaignName"),
    "site_address_line1": text("loss_contact_info.Address.AddressLine1"),
    "site_city": text("loss_contact_info.Address.City"),
    "site_postal_code": text("loss_contact_info.Address.PostalCode"),
    "site_phone": text("loss_contact_info.MainPhone.Number"),
}
EXTERNAL_COMPANY_FIELDS = {
    "relationship_type_name": text("RelationshipTypeName"),
    **COMPANY_FIELDS,
    "company_city": text("CompanyDetails.ContactsDetails.Address.City"),
    "company_email": text("CompanyDetails.ContactsDetails.Email"),
}
EXTERNAL_PERSON_FIELDS = {
    "individual_id": identifier("IndividualDetails.IndividualID"),
    "individual_first_name": text("IndividualDetails.PersonName.FirstName"),
    "individual_last_name": text("IndividualDetails.PersonName.LastName"),
    "individual_email": text("IndividualDetails.ContactsDetails.Email"),
}


def get_external_company_contacts(ops_feed: DataFrame) -> DataFrame:
    """Inner join external companies to their contacts. Duplicate feed deliveries cause the join to fan out."""
    companies, contacts = map(
        materialize,
        get_external_participants(
            ops_feed, EXTERNAL_COMPANY_FIELDS, EXTERNAL_PERSON_FIELDS
        ),
    )
    return salted_join(
        companies, contacts, ["job_id", "position", "relation"], how="inner"
    ).select(
        "job_id",
        "bill_to_type",
        F.col("relation").alias("relationship_type"),
        *EXTERNAL_COMPANY_FIELDS,
        *EXTERNAL_PERSON_FIELDS,
    )


def job_attributes(ops_feed: DataFrame) -> DataFrame:
    """Return every string, number and boolean in each job's latest document, with its JSON path.

    Values from tied versions are deduplicated. Numbers are exact to ten decimal places, and become null
    if they exceed 28 integer digits.
    """
    latest_docs = get_latest_versions(
        get_feed_versions(ops_feed, "job_detail", "job_id"), ["job_id"], "modified"
    )
    attributes = flatten_json(latest_docs.drop("modified"), "payload").where(
        F.isnotnull("value") & (F.col("path") != "$")
    )
    is_number = F.col("json_type") == "number"
    return attributes.select(
        "job_id",
        "path",
        "json_type",
        F.when(~is_number, F.col("value")).alias("text_value"),
        F.when(is_number, F.col("value").try_cast("decimal(38,10)")).alias(
            "number_value"
        ),
    ).distinct()


def compute_control_totals(
    export_name: str, df: DataFrame, amount: Column
) -> DataFrame:
    """Compute row counts and control totals per company so the target system can reconcile its import."""
    aggs = F.count("*").alias("row_count"), sum_or_zero(amount).alias("control_total")
    return (
        df.groupBy("dbid")
        .agg(*aggs)
        .select(F.lit(export_name).alias("export_name"), "*")
    )


def crm_job_details(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export claim, policy and site details to the CRM per field-operations job ID, even if IDs share a job number."""
    details = parse_latest_documents(
        read_source(spark, source_dir, "ops_feed"), "job_detail", "job_id", JOB_FIELDS
    )
    return export("crm/job_details", details, settings)


def crm_job_attributes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export every value in the latest job documents to the CRM, so new JSON keys need no code change."""
    return export(
        "crm/job_attributes",
        job_attributes(read_source(spark, source_dir, "ops_feed")),
        settings,
    )


def crm_external_participants(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export each job's external companies and their contacts to the CRM."""
    company_contacts = get_external_company_contacts(
        read_source(spark, source_dir, "ops_feed")
    )
    return export("crm/external_participants", company_contacts, settings)


def crm_accounting_export(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current job master and the full general ledger to the CRM, and return their control totals."""
    job_master, gl_txn = read_sources(spark, source_dir, "job_master", "gl_txn")
    jobs, ledger = Warehouse(spark, settings).export_all(
        {"crm/jobs": filter_current_versions(job_master), "crm/ledger": gl_txn}
    )
    job_totals = compute_control_totals("jobs", jobs, F.col("revised_contract_amount"))
    # Materialize the totals now so they still describe this export after a later one overwrites it.
    return materialize(
        job_totals.union(
            compute_control_totals(
                "ledger", ledger, coalesce_zero("debit") + coalesce_zero("credit")
            )
        )
    )
