"""Export partner companies, contacts and branches to the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.operators.documents import (
    Fields,
    first_text,
    flag,
    identifier,
    number,
    person,
    text,
)
from tallybeam.operators.graphs import nullify_invalid_parents, find_roots
from tallybeam.operators.reshape import union_feeds
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.feeds import parse_latest_documents, explode_latest_items
from tallybeam.sources.tables import read_source
from tallybeam.storage.warehouse import Warehouse, export


def _address_fields(path: str) -> Fields:
    return {
        "address_line1": text(f"{path}.AddressLine1"),
        "address_line2": text(f"{path}.AddressLine2"),
        "city": text(f"{path}.City"),
        "state_province": text(f"{path}.StateProvince"),
        "postal_code": text(f"{path}.PostalCode"),
    }


def _short_address_fields(path: str, prefix: str) -> Fields:
    """Return the street, city and postal code fields at ``path``, with column names prefixed by ``prefix``."""
    return {
        f"{prefix}_{name}": _address_fields(path)[name]
        for name in ("address_line1", "city", "postal_code")
    }


COMPANY_FIELDS = {
    "is_active": flag("is_active"),
    "name": text("company_info.Name"),
    "company_type": text("company_info.Type"),
    "franchisee_id": identifier("company_info.FranchiseeID"),
    "parent_company_id": identifier("company_info.ParentCompanyID"),
    "category": first_text("company_info.Categories"),
    "marketing_campaign": first_text("company_info.MarketingCampaigns"),
    "rep_name": person("company_info.ResponsibleRep"),
    "sales_stage": text("company_info.SalesStage"),
}
COMPANY_CONTACT_FIELDS = {
    "contact_id": identifier("ContactID"),
    **_address_fields("Address"),
    **_short_address_fields("BillingAddress", "billing"),
    **_short_address_fields("MailingAddress", "mailing"),
    "correspondence_email": text("CorrespondenceEmail"),
    "phone": text("MainPhone.Number"),
    "phone_extension": text("MainPhone.Extension"),
    "website": text("Website"),
}
INDIVIDUAL_FIELDS = {
    "is_active": flag("is_active"),
    "first_name": text("individual_detail_info.Name.FirstName"),
    "last_name": text("individual_detail_info.Name.LastName"),
    "company_id": identifier("individual_detail_info.CompanyID"),
    "contact_type": text("individual_detail_info.ContactType"),
    "job_title": text("individual_detail_info.JobTitle"),
    "potential_referral_revenue": number(
        "individual_detail_info.PotentialReferralRevenue"
    ),
    "rep_first_name": text("individual_detail_info.ResponsibleRep.FirstName"),
    "rep_last_name": text("individual_detail_info.ResponsibleRep.LastName"),
    "sales_stage": text("individual_detail_info.SalesStage"),
}
LOCATION_FIELDS = {
    "provider_id": identifier("provider_id"),
    "name": text("name"),
    "email": text("primary_contact.Email"),
    "phone": text("main_phone.Number"),
    **_address_fields("address"),
}
PROVIDER_FIELDS = {
    "name": text("name"),
    "is_active": flag("is_active"),
    "email": text("primary_email"),
    **_address_fields("address"),
}


def get_current_companies(ops_feed: DataFrame) -> DataFrame:
    return parse_latest_documents(
        ops_feed, "company_detail", "company_id", COMPANY_FIELDS
    )


def find_root_companies(partner_companies: DataFrame) -> DataFrame:
    """Find the root of each company's hierarchy.

    A company whose parent is null, unknown or itself is a root. A parent chain with a cycle has no root.
    """
    edges = (
        partner_companies.groupBy("company_id")
        .agg(F.max("parent_company_id"))
        .toDF("node", "parent")
    )
    has_cycle = F.isnull("depth")
    return find_roots(nullify_invalid_parents(edges)).select(
        F.col("node").alias("company_id"),
        F.when(~has_cycle, F.col("top")).alias("root_id"),
        F.col("depth").cast("int"),
        has_cycle.alias("in_loop"),
    )


def crm_companies(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current record of each partner company to the CRM, including inactive companies."""
    return export(
        "crm/companies",
        get_current_companies(read_source(spark, source_dir, "ops_feed")),
        settings,
    )


def company_hierarchy_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ultimate parent of each partner company so the CRM can roll up by group."""
    return find_root_companies(
        get_current_companies(read_source(spark, source_dir, "ops_feed"))
    )


def crm_company_contacts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current addresses, phone numbers and emails of each partner company to the CRM."""
    ops_feed = read_source(spark, source_dir, "ops_feed")
    contacts = explode_latest_items(
        ops_feed, "company_contacts", "company_id", "contacts", COMPANY_CONTACT_FIELDS
    )
    return export("crm/company_contacts", contacts, settings)


def crm_individuals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current record of each individual contact to the CRM, including inactive contacts."""
    ops_feed = read_source(spark, source_dir, "ops_feed")
    individuals = parse_latest_documents(
        ops_feed, "individual_detail", "individual_id", INDIVIDUAL_FIELDS
    )
    return export("crm/individuals", individuals, settings)


def crm_locations_providers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export branch locations and their providers to the CRM as separate datasets, and return their union."""
    ops_feed = read_source(spark, source_dir, "ops_feed")

    def get_current_records(feed: str, fields: Fields) -> DataFrame:
        return parse_latest_documents(ops_feed, feed, "entity_id", fields).withColumn(
            "feed", F.lit(feed)
        )

    providers = get_current_records("provider_detail", PROVIDER_FIELDS).withColumn(
        "provider_id", F.col("entity_id")
    )
    exported_feeds = Warehouse(spark, settings).export_all(
        {
            "crm/locations": get_current_records("location_detail", LOCATION_FIELDS),
            "crm/providers": providers,
        }
    )
    union_schema = """
        feed string, entity_id bigint, provider_id bigint, name string, is_active boolean, email string, phone string,
        address_line1 string, address_line2 string, city string, state_province string, postal_code string"""
    return union_feeds(union_schema, *exported_feeds)
