"""Account statements: charges and payments with a running balance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.functions.money import AMOUNT_TOTAL
from revspine.functions.nulls import all_not_null
from revspine.functions.vocabulary import INVOICE_STATUSES
from revspine.operators.running import build_hot_key_condition, with_running_aggregates

_LEDGER_KEYS = ["account_id", "currency"]
_INVOICE_COLUMNS = [*_LEDGER_KEYS, "invoice_id", "amount", "invoice_date"]
_ENTRY_COLUMNS = ["entry_date", "entry_type", "invoice_id", "amount"]


def build_statement_entries(invoices: DataFrame, as_of: date) -> DataFrame:
    """Build numbered charge and payment entries with a running balance per account and currency.

    Rows that differ only in status or payment time are deduplicated into one invoice. Each invoice
    produces a charge and, if paid, a payment dated at the earliest ``paid_at``, falling back to the
    invoice date. Entries after ``as_of`` are excluded. Hot keys are partitioned by day so that a
    very large account is not sorted in a single task.
    """
    is_paid = F.col("invoice_status") == "paid"
    first_payment_date = F.min(F.when(is_paid, F.to_date("paid_at")))
    paid_on = F.coalesce(
        first_payment_date, F.when(F.bool_or(is_paid), F.col("invoice_date"))
    )
    stack_expr = "stack(2, invoice_date, 'charge', amount, paid_on, 'payment', -amount)"
    entries = (
        invoices.filter(
            F.col("invoice_status").isin(*INVOICE_STATUSES)
            & all_not_null(*_INVOICE_COLUMNS)
        )
        .groupBy(*_INVOICE_COLUMNS)
        .agg(paid_on.alias("paid_on"))
        .selectExpr(
            *_LEDGER_KEYS,
            "invoice_id",
            f"{stack_expr} AS (entry_date, entry_type, amount)",
        )
        .filter(F.col("entry_date") <= as_of)
        .withColumns(
            {"one": F.lit(1).cast("long"), "change": F.col("amount").cast(AMOUNT_TOTAL)}
        )
    )
    running_sums = {"entry_no": "one", "balance": "change"}
    is_hot_key = build_hot_key_condition(invoices, _LEDGER_KEYS)
    ledger = with_running_aggregates(
        entries,
        _LEDGER_KEYS,
        _ENTRY_COLUMNS,
        F.unix_date("entry_date"),
        running_sums,
        is_large=is_hot_key,
    )
    return ledger.select(*_LEDGER_KEYS, "entry_no", *_ENTRY_COLUMNS, "balance")
