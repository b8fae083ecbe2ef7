"""Recurring-revenue analytics jobs. ``source_dir`` is a built warehouse or a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revspine.analytics import accounts, distribution, growth, lifecycle, retention
from revspine.analytics.tiers import TierChain
from revspine.defaults import AS_OF
from revspine.models.warehouse import load_gold_tables


def mrr_bridge(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Reconcile each month's opening and closing MRR by movement category."""
    gold_tables = load_gold_tables(spark, source_dir, as_of)
    return growth.compute_mrr_bridge(
        gold_tables.mrr_steps(), gold_tables["int_date_spine"]
    )


def account_counts_by_month(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count paying, gained and lost accounts per month, with logo churn and average MRR."""
    gold_tables = load_gold_tables(spark, source_dir, as_of)
    return growth.compute_account_counts(
        gold_tables.mrr_steps(), gold_tables["int_date_spine"]
    )


def mrr_change_causes(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Attribute expansion and contraction to changes in subscription count, tier, billing interval or price."""
    return growth.attribute_mrr_changes(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def committed_mrr(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project committed MRR for the next twelve month ends from recorded start and end dates."""
    return growth.committed_mrr(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def top_mrr_movers(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each month's top ten accounts by MRR gain and top ten by MRR loss."""
    return growth.get_top_movers(load_gold_tables(spark, source_dir, as_of).mrr_steps())


def daily_mrr(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute daily MRR by plan, capturing changes that month-end snapshots miss."""
    return growth.daily_mrr(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def mrr_by_country_and_plan(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate month-end MRR and account counts by country and plan, with all subtotals."""
    gold_tables = load_gold_tables(spark, source_dir)
    return growth.mrr_by_country_and_plan(
        gold_tables["fct_subscription"], gold_tables["dim_account"], as_of
    )


def arr_by_cohort(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute annual recurring revenue by monthly cohort and cohort age."""
    return retention.compute_cohort_arr(
        load_gold_tables(spark, source_dir, as_of).mrr_steps(), as_of
    )


def annual_revenue_retention(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute trailing twelve-month net and gross revenue retention for each month."""
    return retention.compute_annual_retention(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def plan_tier_churn(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly churn per plan, distinguishing lost customers from replaced subscriptions."""
    return retention.compute_tier_churn(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def churn_after_failed_invoice(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the churn of accounts with and without a recently failed invoice."""
    gold_tables = load_gold_tables(spark, source_dir)
    return retention.compute_churn_by_payment_failure(
        gold_tables["fct_subscription"], gold_tables.invoice_records(), as_of
    )


def paying_spells(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List each account's periods of consecutive paying months and the gaps between them."""
    return retention.paying_spells(
        load_gold_tables(spark, source_dir, as_of).mrr_steps(), as_of
    )


def mrr_concentration(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure monthly MRR concentration in the largest accounts."""
    return distribution.compute_mrr_concentration(
        load_gold_tables(spark, source_dir, as_of).mrr_steps(), as_of
    )


def approx_account_mrr_quantiles(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the monthly p25, p50, p90, p99 and maximum MRR across paying accounts."""
    return distribution.compute_mrr_quantiles(
        load_gold_tables(spark, source_dir, as_of).mrr_steps(), as_of
    )


def account_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per account with its country, subscription totals and invoice totals."""
    gold_tables = load_gold_tables(spark, source_dir)
    return accounts.build_account_summary(
        gold_tables["dim_account"],
        gold_tables["fct_subscription"],
        gold_tables["fct_invoice"],
    )


def signup_conversion(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the subscription conversion rate and time to convert for each sign-up month."""
    gold_tables = load_gold_tables(spark, source_dir)
    return accounts.signup_conversion(
        gold_tables["dim_account"], gold_tables["fct_subscription"], as_of
    )


def plan_change_paths(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count upgrades, downgrades and lateral transitions between plans."""
    return lifecycle.plan_change_paths(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def subscription_survival(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate survival curves for subscription records by plan and billing interval."""
    return lifecycle.compute_survival_curves(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    )


def upcoming_renewals(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List annual subscriptions that renew within 90 days, with each account's recent failed invoice count."""
    gold_tables = load_gold_tables(spark, source_dir)
    return lifecycle.upcoming_renewals(
        gold_tables["fct_subscription"], gold_tables.invoice_records(), as_of
    )


def subscription_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every subscription through plan changes and renewals to the start of its contract."""
    return lifecycle.build_subscription_lineage(
        load_gold_tables(spark, source_dir)["fct_subscription"]
    )


def tier_projection(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project the distribution of current accounts across plan tiers for the next 24 months."""
    return TierChain.observe(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    ).projection()


def tier_lifetime_value(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate account lifetime value per tier, including upgrades, churn and reactivations."""
    return TierChain.observe(
        load_gold_tables(spark, source_dir)["fct_subscription"], as_of
    ).lifetime_values()
