"""Monthly distribution of MRR across paying accounts.

Accounts are counted per distinct MRR value, and the values are ranked within narrow buckets, so no
single task has to sort an entire month.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.functions.money import MRR_OPERAND, MRR_TOTAL, safe_divide
from revspine.functions.sketches import histogram_percentile
from revspine.operators.intervals import explode_months, sum_over_intervals
from revspine.operators.joins import skew_join
from revspine.operators.running import with_running_aggregates

_BANDS_PER_DOUBLING = 256
_TOP_ACCOUNTS = 10
_PERCENTILES = (25, 50, 90, 99)


def compute_mrr_concentration(steps: DataFrame, as_of: date) -> DataFrame:
    """Compute the monthly top-ten share, number of accounts covering half of MRR, and Gini coefficient."""
    mrr = F.col("current_mrr").cast("double")
    tied_accounts = F.col("accounts")
    accounts_above = F.col("accounts_above")
    accounts_below = F.col("paying_accounts") - accounts_above - tied_accounts
    accounts_in_top_n = F.least(
        tied_accounts, F.greatest(_TOP_ACCOUNTS - accounts_above, F.lit(0))
    )

    # Double both sides to avoid the rounding error from halving the total.
    doubled_shortfall = F.col("total_mrr") - F.col("mrr_above").cast(MRR_OPERAND) * 2
    accounts_needed = F.expr(
        "missing div (current_mrr * 2) + IF(missing % (current_mrr * 2) > 0, 1, 0)"
    )
    return (
        _rank_mrr_values(steps, as_of)
        .withColumn("missing", doubled_shortfall)
        .groupBy("month_start", "paying_accounts", "total_mrr")
        .agg(
            safe_divide(F.sum(mrr * accounts_in_top_n), "total_mrr").alias(
                "top_ten_share"
            ),
            F.max(
                F.when(
                    F.col("missing") > 0,
                    accounts_above + F.least(accounts_needed, tied_accounts),
                )
            ).alias("accounts_for_half"),
            safe_divide(
                F.sum(mrr * tied_accounts * (accounts_below - accounts_above))
                / F.col("paying_accounts"),
                "total_mrr",
            ).alias("gini"),
        )
        .withColumn("total_mrr", F.col("total_mrr").cast(MRR_TOTAL))
    )


def compute_mrr_quantiles(steps: DataFrame, as_of: date) -> DataFrame:
    """Compute the monthly maximum and percentiles of MRR across paying accounts."""
    cumulative_count = F.col("paying_accounts") - F.col("accounts_above")
    quantiles = (
        histogram_percentile(
            "current_mrr", cumulative_count, "paying_accounts", percentile
        ).alias(f"p{percentile}_mrr")
        for percentile in _PERCENTILES
    )
    return (
        _rank_mrr_values(steps, as_of)
        .groupBy("month_start", "paying_accounts")
        .agg(F.max("current_mrr").alias("max_mrr"), *quantiles)
    )


def _rank_mrr_values(steps: DataFrame, as_of: date) -> DataFrame:
    """Build a monthly histogram of positive MRR, with the accounts and MRR above each value and monthly totals."""
    mrr = F.col("current_mrr")
    mrr_intervals = sum_over_intervals(
        steps.filter(mrr > 0), ["current_mrr"], accounts=F.lit(1), mrr=mrr
    )
    histogram = explode_months(
        mrr_intervals.filter(F.col("accounts") > 0), as_of
    ).select("month_start", "current_mrr", "accounts", F.col("mrr").cast(MRR_OPERAND))
    monthly_totals = histogram.groupBy("month_start").agg(
        F.sum("accounts").alias("paying_accounts"),
        F.sum("mrr").cast(MRR_OPERAND).alias("total_mrr"),
    )
    ranked = with_running_aggregates(
        histogram,
        ["month_start"],
        order=[mrr.desc()],
        block=-F.floor(F.log2(mrr) * _BANDS_PER_DOUBLING),
        sums={"accounts_so_far": "accounts", "mrr_so_far": "mrr"},
    )
    totals_above = {
        f"{name}_above": F.col(f"{name}_so_far") - F.col(name)
        for name in ("accounts", "mrr")
    }
    return skew_join(ranked.withColumns(totals_above), monthly_totals, ["month_start"])
