"""Invoice failure risk and payment delay models.

Account and subscription ids are only used as feature join keys, so they are stored as 64-bit hashes.
Invoices with a null account id share one payment history, as if they came from the same customer.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.dates import shift_months
from revspine.functions.nulls import all_not_null
from revspine.functions.vocabulary import BASE_CURRENCY, PLAN_NAMES
from revspine.operators.joins import skew_join
from revspine.prediction import training
from revspine.workspace import materialize

TEST_MONTHS = 3

# Per-account statistics are smoothed with a prior worth this many invoices from a typical account.
_FAILURE_PRIOR_INVOICES = 10
_FAILURE_PRIOR_RATE = 0.05
_DELAY_PRIOR_INVOICES = 0.5

_TIERS = range(len(PLAN_NAMES) + 1)

# Cap predictions at about sixty years so they stay finite regardless of the model weights.
_MAX_LOG_DAYS = 10.0


def predict_failure_risk(
    invoices: DataFrame, subscriptions: DataFrame, test_start: date, model_dir: str
) -> DataFrame:
    """Train a failure classifier on invoices dated before ``test_start`` and score the rest.

    Account history features only use outcomes dated strictly before each invoice.
    """
    invoice_date = F.col("invoice_date")
    is_failed = F.col("invoice_status") == "failed"
    settled = invoices.filter(
        all_not_null("invoice_id", "invoice_date")
        & F.col("invoice_status").isin("paid", "failed")
    )
    history_window = (
        Window.partitionBy("account")
        .orderBy(invoice_date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    account_history = (
        settled.groupBy(F.xxhash64("account_id").alias("account"), invoice_date)
        .agg(F.count("*").alias("attempts"), F.count_if(is_failed).alias("failures"))
        .withColumns(
            {
                name: F.sum(name).over(history_window)
                for name in ("attempts", "failures")
            }
        )
    )
    unique_invoices = _aggregate_by_invoice(
        settled,
        subscriptions,
        is_foreign=F.bool_or(F.col("currency") != BASE_CURRENCY),
        failed=F.bool_or(is_failed),
        known_failed=F.bool_or(is_failed & (invoice_date < test_start)),
    )
    features_df = skew_join(
        unique_invoices, account_history, ["account", "invoice_date"]
    ).fillna(0)
    features_df = materialize(features_df.drop("account"), "invoice-features")

    prior_failures = _FAILURE_PRIOR_INVOICES * _FAILURE_PRIOR_RATE
    failure_rate = (F.col("failures") + prior_failures) / (
        F.col("attempts") + _FAILURE_PRIOR_INVOICES
    )
    features = [
        F.rint(F.log(failure_rate) * 10),
        F.col("attempts") == 0,
        invoice_date == F.col("start_date"),
        F.col("is_foreign"),
        F.col("tier") == 2,
        F.col("tier") == 3,
    ]
    model = training.fit_classifier(
        features_df.filter(invoice_date < test_start),
        features,
        "known_failed",
        model_dir,
    )
    return training.predict(
        model, features_df.filter(invoice_date >= test_start), features
    ).select(
        "invoice_id",
        "failed",
        training.positive_probability().alias("failure_probability"),
    )


def predict_payment_delay(
    invoices: DataFrame, subscriptions: DataFrame, test_start: date, model_dir: str
) -> DataFrame:
    """Train on invoices paid before ``test_start`` and predict delays for the quarter starting on that date.

    The target is log-transformed, so the regression estimates the typical delay and is not
    skewed by the few invoices that are paid very late.
    """
    paid = invoices.filter(
        all_not_null("invoice_id", "invoice_date", "paid_at")
        & (F.col("invoice_status") == "paid")
    )
    is_known = F.col("paid_date") < test_start
    in_quarter = (F.col("invoice_date") >= test_start) & (
        F.col("invoice_date") < shift_months(test_start, TEST_MONTHS)
    )
    invoice_delays = materialize(
        _aggregate_by_invoice(
            paid, subscriptions, paid_date=F.min("paid_at").cast("date")
        )
        .filter(is_known | in_quarter)
        .withColumn("actual_days", F.datediff("paid_date", "invoice_date"))
        .select(
            "invoice_id", "account", "tier", "actual_days", is_known.alias("is_known")
        ),
        "payment-delays",
    )

    # Pre-aggregate so that even a large account has at most one row per tier and delay.
    delay_counts = (
        invoice_delays.filter("is_known")
        .groupBy("account", "tier", "actual_days")
        .count()
    )
    count = F.col("count")
    log_days = F.log1p(F.greatest("actual_days", F.lit(0)))
    row_values = {"log_days": log_days} | {
        f"on_tier_{tier}": (F.col("tier") == tier).cast("int") for tier in _TIERS
    }
    aggs = {"payments": F.sum(count)} | {
        name: F.sum(value * count) for name, value in row_values.items()
    }

    # Leave-one-out encoding: exclude each training invoice from its account's aggregates to avoid target leakage.
    window = Window.partitionBy("account")
    train_df = delay_counts.withColumns(
        {name: agg.over(window) - row_values.get(name, 1) for name, agg in aggs.items()}
    )
    features = [
        *(F.col("tier") == tier for tier in _TIERS[1:]),
        *(
            F.rint(20 * F.col(name) / (F.col("payments") + _DELAY_PRIOR_INVOICES))
            for name in row_values
        ),
    ]
    model = training.fit_regression(train_df, features, log_days, count, model_dir)

    account_stats = delay_counts.groupBy("account").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    test_df = skew_join(
        invoice_delays.filter("NOT is_known"), account_stats, ["account"]
    )
    predicted_days = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_DAYS))
    )
    return training.predict(model, test_df, features).select(
        "invoice_id", "actual_days", predicted_days.alias("predicted_days")
    )


def _aggregate_by_invoice(
    invoices: DataFrame, subscriptions: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per invoice id and join the subscription's tier and start date."""
    subscription_attrs = (
        subscriptions.filter(all_not_null("subscription_id"))
        .groupBy(F.xxhash64("subscription_id").alias("subscription"))
        .agg(
            F.max(training.tier_number()).alias("tier"),
            F.min("start_date").alias("start_date"),
        )
    )
    unique_invoices = invoices.groupBy("invoice_id").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.min(F.xxhash64("account_id")).alias("account"),
        F.min(F.xxhash64("subscription_id")).alias("subscription"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return (
        skew_join(unique_invoices, subscription_attrs, ["subscription"])
        .fillna({"tier": 0})
        .drop("subscription")
    )
