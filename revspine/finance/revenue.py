"""Billings, price realization and revenue recognition."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revspine.functions.dates import month_end, truncate_to_month
from revspine.functions.money import AMOUNT_TOTAL, USD_TOTAL, safe_divide, sum_or_zero
from revspine.functions.nulls import all_not_null
from revspine.operators.intervals import fill_missing_months
from revspine.operators.joins import skew_join

# Invoices below this fraction of the plan price count as discounted; smaller gaps are attributed to FX.
DISCOUNT_THRESHOLD = Decimal("0.95")

# Leaves enough precision headroom to multiply and divide by 12 without losing scale.
_USD_OPERAND = DecimalType(31, 12)
_CENTS = DecimalType(20, 2)


def compute_monthly_billings(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice row counts, distinct accounts and amounts by month, currency and status."""
    return invoices.groupBy(
        truncate_to_month("invoice_date").alias("month_start"),
        "currency",
        "invoice_status",
    ).agg(
        F.count("*").alias("invoice_count"),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted_count"),
        F.count_distinct("account_id").alias("account_count"),
        sum_or_zero("amount", AMOUNT_TOTAL).alias("amount"),
        sum_or_zero("amount_usd", USD_TOTAL).alias("amount_usd"),
    )


def price_realization(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compare invoiced USD with the contracted price for the same periods, per month and plan.

    If a subscription ID has conflicting rows, the row with the highest price is used.
    """
    contract_terms = (
        subscriptions.filter("plan_price > 0")
        .groupBy("subscription_id")
        .agg(F.max(F.struct("plan_price", "plan_name")).alias("terms"))
        .select("subscription_id", "terms.*")
    )
    return (
        skew_join(
            invoices.filter(all_not_null("invoice_date", "amount_usd")),
            contract_terms,
            ["subscription_id"],
            "inner",
        )
        .groupBy(truncate_to_month("invoice_date").alias("month_start"), "plan_name")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if(
                F.col("amount_usd") < F.col("plan_price") * DISCOUNT_THRESHOLD
            ).alias("discounted_count"),
            sum_or_zero("plan_price", USD_TOTAL).alias("contracted_usd"),
            sum_or_zero("amount_usd", USD_TOTAL).alias("billed_usd"),
        )
        .withColumn("realization_rate", safe_divide("billed_usd", "contracted_usd"))
    )


def compute_recognized_revenue(
    invoices: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute billed, recognized and deferred USD per month, amortizing annual invoices over 12 months.

    Invoices are aggregated by month first, and amortization is a rolling sum over those totals.
    Intermediate values are scaled by 12 and divided once, so only the final amounts are rounded to cents.
    """
    annual_subscriptions = (
        subscriptions.filter(F.col("plan_interval") == "annual")
        .select("subscription_id")
        .distinct()
        .withColumn("is_annual", F.lit(True))
    )
    eligible_invoices = invoices.filter(
        F.col("invoice_status").isin("paid", "pending")
        & all_not_null("amount_usd")
        & (F.col("invoice_date") <= month_end(as_of))
    ).select(
        "subscription_id",
        truncate_to_month("invoice_date").alias("month_start"),
        "amount_usd",
    )
    is_annual = all_not_null("is_annual")
    monthly_billings = (
        skew_join(eligible_invoices, annual_subscriptions, ["subscription_id"])
        .groupBy("month_start")
        .agg(
            sum_or_zero("amount_usd", _USD_OPERAND, where=~is_annual).alias("at_once"),
            sum_or_zero("amount_usd", _USD_OPERAND, where=is_annual).alias("spread"),
        )
    )
    month_window = Window.orderBy("month_start")
    non_annual_usd = F.col("at_once")
    annual_usd = F.col("spread")
    rolling_annual_usd = F.col("released")
    return (
        fill_missing_months(monthly_billings, as_of)
        .withColumn(
            "released",
            F.sum(annual_usd).over(month_window.rowsBetween(-11, 0)).cast(_USD_OPERAND),
        )
        .select(
            "month_start",
            (non_annual_usd + annual_usd).cast(_CENTS).alias("billed_usd"),
            _amortize_monthly(non_annual_usd * 12 + rolling_annual_usd).alias(
                "recognized_usd"
            ),
            _amortize_monthly(
                F.sum(annual_usd * 12 - rolling_annual_usd).over(month_window)
            ).alias("deferred_usd"),
        )
    )


def _amortize_monthly(amount: Column) -> Column:
    return (amount.cast(_USD_OPERAND) / 12).cast(_CENTS)
