"""Per-account anomaly detection for invoices and MRR changes.

Each observation is compared with a baseline on a log scale: an invoice's USD amount with its
subscription's price, and a month's MRR with the previous month's. The expected deviation is
estimated per account, so a recurring discount or frequent plan changes are not flagged.

Invoices are converted at the latest exchange rate on or before the invoice date. Without one, an invoice
stays in its local currency, and its price is scaled by that currency's median amount-to-price ratio.

Deviations are binned to about one percent, and the resulting histogram is scored instead of the rows.
Its size per account is bounded, and only the few anomalous bins are joined back to the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspine.finance.currency import join_rates_as_of
from revspine.functions.money import to_usd
from revspine.functions.nulls import all_not_null
from revspine.functions.vocabulary import BASE_CURRENCY
from revspine.operators.frames import union_all
from revspine.operators.joins import skew_join
from revspine.workspace import materialize

REVIEW_THRESHOLD = 4.0

# Each account's history is smoothed with this many pseudo-observations from a typical account.
_PRIOR_OBSERVATIONS = 3

# Deviations are clipped to this limit when estimating mean and variance, so one outlier cannot mask another.
_CLIP_LIMIT = 1.0

# Floor on the standard deviation, so deviations of a few percent (e.g. from exchange rates) are not flagged.
_MIN_STDDEV = 0.05

# Most invoices of a large account fall in the same bin, so bins are salted by subscription to avoid skew.
_HISTOGRAM_KEYS = ["kind", "account_id", "difference", "salt"]
_NUM_SALT_BUCKETS = 256

# Invoices are deduplicated on these columns, ignoring payment fields.
_CHARGE_COLUMNS = [
    "invoice_id",
    "account_id",
    "subscription_id",
    "invoice_date",
    "amount",
    "currency",
]

# With fewer invoices than this, a currency's median amount-to-price ratio could be driven by the anomaly itself.
_MIN_RATIO_OBSERVATIONS = 3


def build_review_queue(
    invoices: DataFrame,
    rates: DataFrame,
    subscriptions: DataFrame,
    mrr_steps: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Score all observations and rank those with a ``score`` of at least ``threshold``.

    The score is the absolute z-score relative to the account's history. Ties share a rank.
    ``observed`` and ``expected`` are denominated in ``unit``. Only invoices with a null amount cannot be scored.
    """
    charges = _get_invoice_observations(
        join_rates_as_of(invoices, rates), subscriptions
    )
    raw_observations = materialize(
        union_all([charges, _get_mrr_changes(mrr_steps)]), "observations"
    )
    observations = _with_fallback_baseline(
        _with_local_prices(raw_observations)
    ).withColumn("difference", _baseline_deviation())
    scored_bins = _score_histogram(
        observations.groupBy(*_HISTOGRAM_KEYS).count(),
        _mean_squared_deviation(raw_observations),
    )
    anomalous_bins = materialize(
        scored_bins.filter(F.col("score") >= threshold), "unusual"
    )

    # Scores are bounded and rounded to two decimals, so the unpartitioned window sorts few distinct values.
    higher_count = F.sum("tied").over(Window.orderBy(F.desc("score"))) - F.col("tied")
    ranks = (
        anomalous_bins.groupBy("score")
        .agg(F.sum("count").alias("tied"))
        .select("score", (higher_count + 1).alias("rank"))
    )
    queue = skew_join(
        skew_join(
            observations, anomalous_bins, _HISTOGRAM_KEYS, "inner", match_nulls=True
        ),
        ranks,
        ["score"],
    )
    return queue.select(
        "rank",
        "kind",
        "account_id",
        "invoice_id",
        "event_date",
        "unit",
        F.round("observed", 2).alias("observed"),
        F.round(F.sinh(F.asinh("baseline") + F.col("norm")), 2).alias("expected"),
        "score",
    )


def _get_invoice_observations(
    invoices: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    prices = (
        subscriptions.filter("plan_price > 0")
        .groupBy("subscription_id")
        .agg(F.max("plan_price").alias("price"))
    )
    charges = (
        invoices.filter(all_not_null("amount"))
        .select(*_CHARGE_COLUMNS, to_usd().alias("amount_usd"))
        .distinct()
    )
    return skew_join(charges, prices, ["subscription_id"]).selectExpr(
        "'invoice' AS kind",
        "account_id",
        "invoice_id",
        "invoice_date AS event_date",
        f"IF(amount_usd IS NULL, currency, '{BASE_CURRENCY}') AS unit",
        "double(coalesce(amount_usd, amount)) AS observed",
        "double(price) AS baseline",
        f"pmod(hash(subscription_id), {_NUM_SALT_BUCKETS}) AS salt",
    )


def _get_mrr_changes(mrr_steps: DataFrame) -> DataFrame:
    """Return MRR changes, excluding new business and churn, which are reported separately."""
    current = F.col("current_mrr")
    previous = F.col("previous_mrr")
    return mrr_steps.filter(
        (current != previous) & ((current < 0) | ((current != 0) & (previous > 0)))
    ).selectExpr(
        "'mrr_jump' AS kind",
        "account_id",
        "valid_from AS event_date",
        f"'{BASE_CURRENCY}' AS unit",
        "double(current_mrr) AS observed",
        "double(previous_mrr) AS baseline",
    )


def _with_local_prices(observations: DataFrame) -> DataFrame:
    """Scale the baselines of unconverted invoices to local currency using its median amount-to-price ratio."""
    is_converted = F.col("unit").eqNullSafe(BASE_CURRENCY)
    unconverted_df = observations.filter(~is_converted)
    log_ratio = F.round(F.log(F.col("observed") / F.col("baseline")), 2)
    median_ratio = F.when(
        F.count(log_ratio) >= _MIN_RATIO_OBSERVATIONS, F.exp(F.median(log_ratio))
    ).otherwise(1.0)
    scaled_df = skew_join(
        unconverted_df,
        unconverted_df.groupBy("unit").agg(median_ratio.alias("ratio")),
        ["unit"],
        match_nulls=True,
    )
    scaled_df = scaled_df.withColumn(
        "baseline", F.col("baseline") * F.col("ratio")
    ).drop("ratio")
    return observations.filter(is_converted).unionByName(scaled_df)


def _with_fallback_baseline(observations: DataFrame) -> DataFrame:
    """Impute missing baselines with the account's log-scale mean invoice amount in the same currency."""
    fallback_baselines = (
        observations.filter("kind = 'invoice'")
        .groupBy("account_id", "unit")
        .agg(F.sinh(F.avg(F.asinh("observed"))).alias("baseline"))
    )
    missing_df = observations.filter("baseline IS NULL").drop("baseline")
    imputed_df = skew_join(
        missing_df, fallback_baselines, ["account_id", "unit"], match_nulls=True
    )
    return observations.filter("baseline IS NOT NULL").unionByName(imputed_df)


def _baseline_deviation() -> Column:
    return F.rint((F.asinh("observed") - F.asinh("baseline")) * 100) / 100


def _clip(deviation: Column) -> Column:
    return F.greatest(F.least(deviation, F.lit(_CLIP_LIMIT)), F.lit(-_CLIP_LIMIT))


def _mean_squared_deviation(observations: DataFrame) -> Column:
    """Return the mean squared clipped deviation across all accounts for each row's ``kind``."""
    is_invoice = F.col("kind") == "invoice"
    squared = _clip(_baseline_deviation()) ** 2
    means = (F.avg(F.when(is_invoice, squared)), F.avg(F.when(~is_invoice, squared)))
    comparable_df = observations.filter(
        all_not_null("baseline") & (F.col("unit") == BASE_CURRENCY)
    )
    invoice_mean, mrr_change_mean = (
        mean or 0.0 for mean in comparable_df.agg(*means).first()
    )
    return F.when(is_invoice, invoice_mean).otherwise(mrr_change_mean)


def _score_histogram(histogram: DataFrame, prior_variance: Column) -> DataFrame:
    deviation = F.col("difference")
    count = F.col("count")
    clipped = _clip(deviation)
    squared = clipped * clipped

    # Use leave-one-out statistics per account, so an outlier cannot mask itself.
    account_window = Window.partitionBy("kind", "account_id")
    effective_count = F.sum(count).over(account_window) - 1 + _PRIOR_OBSERVATIONS
    mean = (F.sum(clipped * count).over(account_window) - clipped) / effective_count
    sum_of_squares = (
        F.sum(squared * count).over(account_window)
        - squared
        + _PRIOR_OBSERVATIONS * prior_variance
    )
    stddev = F.sqrt(
        F.greatest(
            sum_of_squares / effective_count - mean * mean, F.lit(_MIN_STDDEV**2)
        )
    )
    return histogram.select(
        *_HISTOGRAM_KEYS,
        count,
        mean.alias("norm"),
        F.round(F.abs(deviation - mean) / stddev, 2).alias("score"),
    )
