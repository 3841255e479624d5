"""Cloud-ledger account classification and project totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import total
from tallybeam.functions.text import map_literal_values
from tallybeam.sources.tables import read_source

BALANCE_SHEET = "balancesheet"
INCOME_STATEMENT = "incomestatement"

# The ledger's standard account categories, by class.
STANDARD_CATEGORIES = {
    "Asset": (
        "Inventory",
        "Fixed Assets",
        "Other Current Assets",
        "Cash and Cash Equivalents",
        "Intercompany Receivable",
        "Accounts Receivable",
        "Deposits and Prepayments",
        "Goodwill",
        "Intangible Assets",
        "Short-Term Investments",
        "Accumulated Depreciation",
        "Other Assets",
        "Unrealized Currency Gain/Loss",
        "Patents",
        "Investment in Subsidiary",
        "Escrows and Reserves",
        "Long Term Investments",
    ),
    "Equity": ("Partners Equity", "Retained Earnings", "Dividend Paid"),
    "Expense": (
        "Advertising and Promotion Expense",
        "Other Operating Expense",
        "Cost of Sales Revenue",
        "Professional Services Expense",
        "Cost of Services Revenue",
        "Payroll Expense",
        "Payroll Taxes",
        "Travel Expense",
        "Cost of Goods Sold",
        "Other Expenses",
        "Compensation Expense",
        "Federal Tax",
        "Depreciation Expense",
    ),
    "Liability": (
        "Accounts Payable",
        "Other Current Liabilities",
        "Accrued Liabilities",
        "Note Payable - Current",
        "Deferred Taxes Liabilities - Long Term",
        "Note Payable - Long Term",
        "Other Liabilities",
        "Deferred Revenue - Current",
    ),
    "Revenue": (
        "Revenue",
        "Revenue - Sales",
        "Dividend Income",
        "Revenue - Other",
        "Other Income",
        "Revenue - Services",
        "Revenue - Products",
    ),
}


def classification() -> Column:
    """Return the account's classification, or null if it has no category.

    A custom category with a normal debit balance is an asset or an expense, depending on the statement.
    Every other custom category is reported as a liability, even on the income statement.
    """
    standard_cases = (
        F.when(F.col("category").isin(*categories), name)
        for name, categories in STANDARD_CATEGORIES.items()
    )
    statement_class = map_literal_values(
        "account_type", {BALANCE_SHEET: "Asset", INCOME_STATEMENT: "Expense"}
    )
    debit_class = F.when(F.col("normal_balance") == "debit", statement_class)
    return F.when(
        F.isnotnull("category"),
        F.coalesce(*standard_cases, debit_class, F.lit("Liability")),
    )


def classify_accounts(ledger_entry: DataFrame) -> DataFrame:
    accounts = ledger_entry.select(
        "account_no", "account_title", "account_type", "category", "normal_balance"
    )
    return accounts.distinct().withColumn("classification", classification())


def total_by_project(ledger_entry: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate entries by project and ``group_cols``.

    Totals span all books, states and currencies, so they suit project analysis but not financial statements.
    """
    return (
        ledger_entry.where(F.isnotnull("project_id"))
        .groupBy("project_id", *group_cols)
        .agg(total("amount").alias("amount"), F.count("*").alias("entry_count"))
    )


def account_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each cloud-ledger account as asset, equity, expense, liability or revenue."""
    return classify_accounts(read_source(spark, source_dir, "ledger_entry"))


def project_account_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's cloud-ledger totals by account and item."""
    return total_by_project(
        read_source(spark, source_dir, "ledger_entry"),
        "account_title",
        "account_type",
        "item_id",
    )


def project_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's cloud-ledger totals by item, for comparison with its cost codes."""
    return total_by_project(read_source(spark, source_dir, "ledger_entry"), "item_id")
