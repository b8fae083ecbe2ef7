"""Account-level analytics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.functions.dates import truncate_to_month
from revspine.functions.money import ACCOUNT_MRR, USD_TOTAL, coalesce_zero, safe_divide


def get_account_countries(accounts: DataFrame) -> DataFrame:
    """Return one country per account id to prevent join fan-out, using the minimum code on conflicts."""
    return (
        accounts.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("country_code").alias("country_code"))
    )


def build_account_summary(
    accounts: DataFrame, subscriptions: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Build one summary row per account. Both fact tables are aggregated by account before the join."""
    subscription_totals = subscriptions.groupBy("account_id").agg(
        F.count("*").alias("subscription_count"),
        F.min("start_date").alias("first_start_date"),
        F.sum(F.when(F.col("is_active"), F.col("mrr_amount"))).alias("current_mrr"),
    )
    invoice_totals = invoices.groupBy("account_id").agg(
        F.count("*").alias("invoice_count"),
        F.count_if("is_failed").alias("failed_count"),
        F.sum(F.when(F.col("invoice_status") == "paid", F.col("amount_usd"))).alias(
            "paid_usd"
        ),
        F.max("invoice_date").alias("last_invoice_date"),
    )
    return (
        get_account_countries(accounts)
        .join(subscription_totals, "account_id", "left")
        .join(invoice_totals, "account_id", "left")
        .fillna(0, ["subscription_count", "invoice_count", "failed_count"])
        .withColumns(
            {
                "current_mrr": coalesce_zero("current_mrr", ACCOUNT_MRR),
                "paid_usd": coalesce_zero("paid_usd", USD_TOTAL),
            }
        )
    )


def signup_conversion(
    accounts: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the subscription conversion rate and median days to convert for each sign-up month."""
    signups = (
        accounts.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("account_created_at").cast("date").alias("signup_date"))
        .filter(F.col("signup_date") <= as_of)
    )
    first_starts = (
        subscriptions.filter(F.col("start_date") <= as_of)
        .groupBy("account_id")
        .agg(F.min("start_date").alias("first_start"))
    )
    days_since_signup = F.datediff("first_start", "signup_date")
    days_to_convert = F.when(days_since_signup < 0, 0).otherwise(days_since_signup)
    # The exact median keeps one counter per distinct day count, so memory is bounded by the date range.
    return (
        signups.join(first_starts, "account_id", "left")
        .groupBy(truncate_to_month("signup_date").alias("signup_month"))
        .agg(
            F.count("*").alias("account_count"),
            F.count(days_to_convert).alias("converted_count"),
            F.count_if(days_to_convert <= 30).alias("converted_in_30_days"),
            safe_divide(F.count(days_to_convert), F.count("*")).alias(
                "conversion_rate"
            ),
            F.median(days_to_convert).alias("median_wait_days"),
        )
    )
