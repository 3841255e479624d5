"""Monthly balance sheet and profit-and-loss statement for the cloud ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybeam.functions.dates import month_start
from tallybeam.functions.money import cast_to_total_type, sum_or_zero
from tallybeam.operators.periods import running_balances
from tallybeam.operators.windows import cumulative_frame
from tallybeam.plans.ledger.accounts import (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    classification,
)
from tallybeam.plans.ledger.balances import (
    RETAINED_EARNINGS_LINE,
    is_reportable,
    get_ledger_calendar,
)
from tallybeam.sources.tables import read_source

BALANCES = "balance_sheet"
PROFIT_AND_LOSS = "profit_and_loss"

_BOOK_KEYS = ("book_id", "entry_state", "currency")
_HEADING_COLUMNS = ("classification", "category")
_LINE_KEYS = ("statement", *_BOOK_KEYS, "level", *_HEADING_COLUMNS)
_MONTH_COLUMN = "period_first_day"


def _aggregate_monthly_movements(ledger_entry: DataFrame) -> DataFrame:
    """Aggregate ``net_amount`` for every line, subtotal and total in each month in which it has entries.

    Income appears on the profit-and-loss statement, and also on the balance sheet as retained earnings.
    """
    account_types = (BALANCE_SHEET, INCOME_STATEMENT)
    category_totals = (
        ledger_entry.where(F.col("account_type").isin(*account_types))
        .withColumns(
            {
                "classification": classification(),
                _MONTH_COLUMN: month_start("entry_date_at"),
            }
        )
        .groupBy("account_type", *_BOOK_KEYS, *_HEADING_COLUMNS, _MONTH_COLUMN)
        .agg(
            F.sum(F.when(is_reportable(*account_types), F.col("amount"))).alias(
                "amount"
            )
        )
    )
    is_income = F.col("account_type") == INCOME_STATEMENT
    target_statements = F.when(is_income, F.lit([BALANCES, PROFIT_AND_LOSS])).otherwise(
        F.lit([BALANCES])
    )

    def build_heading(column_name: str, *levels: str) -> Column:
        retained_earnings = F.when(
            is_income & (F.col("statement") == BALANCES),
            RETAINED_EARNINGS_LINE[column_name],
        )
        return F.when(
            F.col("level").isin(*levels), F.coalesce(retained_earnings, column_name)
        )

    return (
        category_totals.withColumn("statement", F.explode(target_statements))
        .withColumn("level", F.explode(F.lit(["total", *_HEADING_COLUMNS])))
        .withColumn(
            "classification", build_heading("classification", *_HEADING_COLUMNS)
        )
        .withColumn("category", build_heading("category", "category"))
        .groupBy(*_LINE_KEYS, _MONTH_COLUMN)
        .agg(sum_or_zero("amount").alias("net_amount"))
    )


def build_financial_statements(ledger_entry: DataFrame) -> DataFrame:
    """Build one row per statement line and ledger month.

    Amounts keep their stored signs, and books, entry states and currencies are aggregated separately.
    Balance-sheet lines report the closing balance; profit-and-loss lines report monthly and year-to-date amounts.
    ``level`` distinguishes a subtotal from a line whose category is unknown.
    """
    months = get_ledger_calendar(ledger_entry)
    lines = running_balances(
        _aggregate_monthly_movements(ledger_entry),
        _LINE_KEYS,
        _MONTH_COLUMN,
        months,
        {"balance": "net_amount"},
    )
    is_profit_and_loss = F.col("statement") == PROFIT_AND_LOSS
    amount = cast_to_total_type(
        F.when(is_profit_and_loss, F.col("net_amount")).otherwise(F.col("balance"))
    )
    ytd_window = cumulative_frame(
        Window.partitionBy(*_LINE_KEYS, F.year(_MONTH_COLUMN)).orderBy(_MONTH_COLUMN)
    )
    return lines.select(
        "statement",
        *_BOOK_KEYS,
        _MONTH_COLUMN,
        "level",
        *_HEADING_COLUMNS,
        amount.alias("amount"),
        cast_to_total_type(
            F.when(is_profit_and_loss, F.sum("net_amount").over(ytd_window))
        ).alias("year_to_date"),
        F.lag(amount, 12)
        .over(Window.partitionBy(*_LINE_KEYS).orderBy(_MONTH_COLUMN))
        .alias("prior_year_amount"),
    )


def financial_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly balance sheet and profit and loss, with subtotals, year-to-date and prior-year amounts."""
    return build_financial_statements(read_source(spark, source_dir, "ledger_entry"))
