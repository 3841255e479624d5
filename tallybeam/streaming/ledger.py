"""Streaming updates of balance-sheet balances from ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybeam.functions.dates import month_start
from tallybeam.functions.money import cast_to_total_type, coalesce_zero, sum_or_zero
from tallybeam.operators.windows import preceding_frame
from tallybeam.plans.ledger.accounts import BALANCE_SHEET
from tallybeam.plans.ledger.balances import is_reportable
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.storage.partitions import month_partition
from tallybeam.storage.warehouse import Warehouse
from tallybeam.streaming.runner import process_available_batches, stream_source
from tallybeam.streaming.sinks import add_to_totals, cached

_SERIES_KEYS = ("account_no", "account_title", "book_id", "currency", "entry_state")
_COLUMNS = (*_SERIES_KEYS, "account_type", "entry_date_at", "amount")
_KEYS = (*_SERIES_KEYS, "period_first_day")


def restate_balances(movements: DataFrame, totals: DataFrame) -> DataFrame:
    """Recompute balances for the trailing months from all of their ``movements`` and each series' all-time total.

    A month's ending balance is the total minus all later movements, so earlier months are not needed.
    """
    monthly_net = movements.groupBy(*_KEYS).agg(
        sum_or_zero("amount").alias("net_amount")
    )
    later_net = F.sum("net_amount").over(
        preceding_frame(
            Window.partitionBy(*_SERIES_KEYS).orderBy(F.desc("period_first_day"))
        )
    )
    ending_balance = cast_to_total_type(F.col("amount") - coalesce_zero(later_net))
    return monthly_net.join(totals, list(_SERIES_KEYS)).select(
        *_KEYS, "net_amount", ending_balance.alias("ending_amount")
    )


def update_balances(ledger_entry: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fold a stream of ledger entries into ``prepared/balance_sheet``, from each batch's earliest month on."""
    balances = warehouse.table(
        "prepared/balance_sheet", month_partition("period_first_day")
    )
    # Like the checkpoint, the totals are stored under the table directory, so that they are kept or dropped with it.
    totals = warehouse.table("prepared/balance_sheet/_totals")
    entries = ledger_entry.where(is_reportable(BALANCE_SHEET)).select(
        *_SERIES_KEYS, month_start("entry_date_at").alias("period_first_day"), "amount"
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if balances.has_applied(batch_id):
            return
        with cached(batch_df) as movements:
            add_to_totals(totals, movements, _SERIES_KEYS, ["amount"], batch_id)
            affected_months = balances.partitions_of(movements)
            if affected_months and balances.exists():
                affected_months |= {
                    month
                    for month in balances.folders()
                    if int(month) > min(map(int, affected_months))
                }
                movements = movements.union(
                    balances.read(affected_months).select(*_KEYS, "net_amount")
                )
            balances.replace_partitions(
                restate_balances(movements, totals.read()), affected_months, batch_id
            )

    return process_available_batches(entries, balances, apply_batch)


def stream_ledger_balances(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the balance-sheet balances, restating the months that follow a late-arriving entry."""
    warehouse = Warehouse(spark, settings)
    return update_balances(
        stream_source(warehouse, source_dir, "ledger_entry", _COLUMNS), warehouse
    )
