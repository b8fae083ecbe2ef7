"""Currency conversions beyond the same-day rate lookup used by the invoice fact table."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from revspine.functions.dates import truncate_to_month
from revspine.functions.money import USD_TOTAL, to_usd, sum_or_zero
from revspine.functions.nulls import all_not_null
from revspine.functions.vocabulary import BASE_CURRENCY
from revspine.operators.joins import asof_join, skew_join
from revspine.workspace import materialize


def deduplicate_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate exchange rates, keeping the highest rate per foreign currency and date."""
    return (
        rates.filter((F.col("currency") != BASE_CURRENCY) & all_not_null("rate_date"))
        .groupBy("currency", "rate_date")
        .agg(F.max("rate_to_usd").alias("rate_to_usd"))
    )


def get_valid_rates(rates: DataFrame) -> DataFrame:
    """Return the positive daily rates, deduplicated by currency and date."""
    return deduplicate_rates(rates.filter(F.col("rate_to_usd") > 0))


def join_rates_as_of(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``rate_to_usd`` from the latest valid rate on or before each invoice date."""
    as_of_rates = asof_join(
        invoices, get_valid_rates(rates), ["currency"], "invoice_date", "rate_date"
    )
    return skew_join(
        invoices,
        materialize(as_of_rates, "carried-rates"),
        ["currency", "invoice_date"],
    )


def convert_at_as_of_rate(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each invoice row to USD at the latest valid rate on or before its date."""
    return join_rates_as_of(invoices, rates).select(
        "invoice_id",
        "currency",
        "invoice_date",
        "amount",
        "rate_date",
        "rate_to_usd",
        F.datediff("invoice_date", "rate_date").alias("rate_age_days"),
        to_usd().alias("amount_usd"),
    )


def compute_realized_fx_gain(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute USD received minus USD booked at invoicing, per payment month and currency."""
    payments = (
        invoices.filter(
            (F.col("invoice_status") == "paid") & (F.col("currency") != BASE_CURRENCY)
        )
        .filter(all_not_null("amount", "paid_at"))
        .select(
            "currency",
            "amount",
            "invoice_date",
            F.col("paid_at").cast("date").alias("paid_date"),
        )
    )
    valid_rates = get_valid_rates(rates)
    for date_col, rate_col in (
        ("invoice_date", "booked_rate"),
        ("paid_date", "received_rate"),
    ):
        renamed_rates = valid_rates.withColumnsRenamed(
            {"rate_date": date_col, "rate_to_usd": rate_col}
        )
        payments = skew_join(payments, renamed_rates, ["currency", date_col])

    monthly_groups = payments.groupBy(
        truncate_to_month("paid_date").alias("paid_month"), "currency"
    )
    return _sum_usd_at_both_rates(
        monthly_groups, F.lit(1), booked_usd="booked_rate", received_usd="received_rate"
    ).withColumn(
        "fx_gain_usd", (F.col("received_usd") - F.col("booked_usd")).cast(USD_TOTAL)
    )


def compute_constant_currency_billings(
    invoices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute billings per month and currency at both invoice-date and prior-year exchange rates.

    The difference is the FX contribution to year-over-year growth. Dates without a valid rate
    are forward-filled from the latest earlier rate.
    """
    daily_billings = (
        invoices.filter(all_not_null("invoice_date", "currency", "amount"))
        .groupBy("currency", "invoice_date")
        .agg(F.count("*").alias("invoices"), F.sum("amount").alias("amount"))
        .withColumn("year_before", F.add_months("invoice_date", -12))
    )
    with_rates = daily_billings = materialize(daily_billings, "daily-billings")
    for date_col, rate_col in (
        ("invoice_date", "actual_rate"),
        ("year_before", "constant_rate"),
    ):
        as_of_rates = asof_join(
            daily_billings, get_valid_rates(rates), ["currency"], date_col, "rate_date"
        )
        with_rates = skew_join(
            with_rates,
            as_of_rates.select(
                "currency", date_col, F.col("rate_to_usd").alias(rate_col)
            ),
            ["currency", date_col],
        )

    monthly_groups = with_rates.groupBy(
        truncate_to_month("invoice_date").alias("month_start"), "currency"
    )
    return _sum_usd_at_both_rates(
        monthly_groups,
        F.col("invoices"),
        billed_usd="actual_rate",
        constant_usd="constant_rate",
    ).withColumn(
        "fx_effect_usd", (F.col("billed_usd") - F.col("constant_usd")).cast(USD_TOTAL)
    )


def _sum_usd_at_both_rates(
    groups: GroupedData, invoice_count: Column, **rate_cols: str
) -> DataFrame:
    """Sum ``amount`` in USD at two rates, using only rows convertible at both so the totals are comparable."""
    is_convertible = (F.col("currency") == BASE_CURRENCY) | all_not_null(
        *rate_cols.values()
    )
    return groups.agg(
        F.sum(invoice_count).alias("invoice_count"),
        sum_or_zero(invoice_count, "long", where=~is_convertible).alias(
            "unrated_count"
        ),
        *(
            sum_or_zero(to_usd(rate=rate_col), USD_TOTAL, where=is_convertible).alias(
                output_col
            )
            for output_col, rate_col in rate_cols.items()
        ),
    )
