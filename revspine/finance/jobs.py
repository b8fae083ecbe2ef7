"""Invoice analytics jobs. ``source_dir`` is a built warehouse or a directory of raw tables.

Jobs that report USD at the booked rate read the invoice fact table, so they reconcile with it.
Jobs that use other rates require the raw tables. So do jobs that count source rows, because
duplicate exchange rates fan out invoice rows in the gold layer.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revspine.defaults import AS_OF
from revspine.finance import currency, estimates, receivables, revenue, statements
from revspine.models.billing import Billing
from revspine.models.warehouse import load_gold_tables
from revspine.sinks.tables import SnapshotTable
from revspine.workspace import job_folder


def monthly_billings_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum billings by month, currency and status, in the invoice currency and in USD."""
    return revenue.compute_monthly_billings(
        load_gold_tables(spark, source_dir)["fct_invoice"]
    )


def price_realization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare invoiced amounts with contracted prices to show how much MRR overstates billings."""
    billing = load_gold_tables(spark, source_dir)
    return revenue.price_realization(
        billing["fct_invoice"], billing["fct_subscription"]
    )


def revenue_recognition(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Amortize invoices over their service months to compute recognized and deferred revenue."""
    billing = load_gold_tables(spark, source_dir)
    return revenue.compute_recognized_revenue(
        billing["fct_invoice"], billing["fct_subscription"], as_of
    )


def invoice_usd_carried_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert every invoice to USD, forward-filling missing exchange rates."""
    billing = Billing.read(spark, source_dir)
    return currency.convert_at_as_of_rate(
        billing["stg_raw_invoices"], billing["stg_raw_exchange_rates"]
    )


def realized_fx_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute realized FX gains and losses between invoicing and payment."""
    billing = Billing.read(spark, source_dir)
    return currency.compute_realized_fx_gain(
        billing["stg_raw_invoices"], billing["stg_raw_exchange_rates"]
    )


def constant_currency_billings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restate monthly billings at prior-year exchange rates to separate growth from FX effects."""
    billing = Billing.read(spark, source_dir)
    return currency.compute_constant_currency_billings(
        billing["stg_raw_invoices"], billing["stg_raw_exchange_rates"]
    )


def receivables_aging(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Sum each account's unpaid invoices in USD by aging bucket."""
    return receivables.compute_aging(
        load_gold_tables(spark, source_dir)["fct_invoice"], as_of
    )


def days_sales_outstanding(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute receivables and days sales outstanding (DSO) at the end of each closed month."""
    return receivables.days_sales_outstanding(
        load_gold_tables(spark, source_dir)["fct_invoice"], as_of
    )


def account_statements(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List every account's charges and payments in order, with the running balance in each billed currency."""
    return statements.build_statement_entries(
        load_gold_tables(spark, source_dir).invoice_records(), as_of
    )


def failed_invoice_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find subscriptions with consecutive failed invoices, and their recovery dates."""
    return receivables.find_failure_streaks(
        load_gold_tables(spark, source_dir).invoice_records()
    )


def approx_days_to_pay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 days to pay by month and currency."""
    return receivables.compute_days_to_pay_quantiles(
        Billing.read(spark, source_dir)["stg_raw_invoices"]
    )


def approx_billed_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct accounts billed per month and currency, with subtotals."""
    return estimates.billed_accounts(
        Billing.read(spark, source_dir)["stg_raw_invoices"]
    )


def approx_trailing_paid_accounts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Save monthly summaries and use them to estimate paying accounts over the trailing 1, 3 and 12 months."""
    invoices = Billing.read(spark, source_dir)["stg_raw_invoices"]
    summary_table = SnapshotTable(
        spark, job_folder(spark, output_dir, "payment_summaries")
    )
    summaries = summary_table.replace(
        estimates.summarize_monthly_payments(invoices, as_of)
    )
    return estimates.estimate_trailing_paid_accounts(summaries, as_of)
