"""Employee expense claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.text import head, right_chars
from tallybeam.operators.joins import skew_join
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source, select_records_by_kind
from tallybeam.storage.warehouse import publish


def allocate_expenses(app_records: DataFrame) -> DataFrame:
    """Return one row per allocation, or per entry or itemization that has no allocations.

    An entry's amounts repeat on each of its rows and must not be summed across them.
    """

    def select_records(kind: str, id_column: str) -> DataFrame:
        return (
            select_records_by_kind(app_records, kind)
            .withColumnRenamed("record_id", id_column)
            .drop("synced")
        )

    itemizations = skew_join(
        select_records("itemization", "itemization_id"),
        select_records("allocation", "allocation_id"),
        "itemization_id",
    )
    entries = skew_join(
        select_records("expense_entry", "expense_entry_id"),
        select_records("expense_report", "report_id"),
        "report_id",
    )
    return skew_join(entries, itemizations, "expense_entry_id").select(
        F.col("expense_entry_id").alias("entry_id"),
        "itemization_id",
        "allocation_id",
        "transaction_date",
        "approved_amount",
        "posted_amount",
        "expense_type_name",
        "vendor_description",
        "org_unit_1",
        "org_unit_2",
        # org_unit_2 has the format "(job) name".
        right_chars(head("org_unit_2", 12), 11).alias("job_number"),
        "approval_status_name",
        "payment_status_name",
        F.col("account_code_1").alias("account_code"),
        F.col("custom_1_code").alias("division"),
        F.col("custom_2_code").alias("allocation_job_number"),
    )


def expense_allocations(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish expense entries with their report status, account allocations and job number."""
    expenses = allocate_expenses(read_source(spark, source_dir, "app_records"))
    return publish("raw/expense_allocations", expenses, settings)
