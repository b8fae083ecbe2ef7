"""Forecast month-end MRR per country."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.analytics.accounts import get_account_countries
from revspine.functions.dates import month_start, calendar_months_between
from revspine.functions.money import MRR_TOTAL
from revspine.functions.nulls import all_not_null
from revspine.models.monthly import get_month_intervals
from revspine.operators.intervals import explode_months, sum_over_intervals
from revspine.workspace import materialize

HORIZON_MONTHS = 6
TREND_MONTHS = 12

# Subscription count at which a country's own trend and the global trend are weighted equally.
_CREDIBILITY_SUBSCRIPTIONS = 200


def forecast_country_mrr(
    subscriptions: DataFrame, accounts: DataFrame, origin: date
) -> DataFrame:
    """Return forecast and actual MRR per country for the months after ``origin``, fitted on totals through its month.

    Each country is extrapolated linearly from its latest level. The slope blends its own trend
    with the global growth rate, because a small country's trend is mostly noise.
    """
    countries = get_account_countries(accounts).filter(all_not_null("country_code"))
    # Pre-aggregate to limit skew in the country join: at most one row per account, start month and end month.
    intervals = (
        get_month_intervals(subscriptions)
        .groupBy("account_id", "valid_from", "valid_to")
        .agg(F.sum("mrr_amount").alias("mrr"), F.count("*").alias("running"))
    )
    totals = sum_over_intervals(
        intervals.join(countries, "account_id"),
        ["country_code"],
        mrr=F.col("mrr"),
        running=F.col("running"),
    )
    series = explode_months(
        totals,
        month_start(origin, HORIZON_MONTHS),
        since=month_start(origin, -TREND_MONTHS),
    )
    series = materialize(
        series.withColumn(
            "ahead", calendar_months_between("month_start", F.lit(origin))
        ),
        "country-mrr",
    )

    months_ahead = F.col("ahead")
    level = F.col("level")
    slope = F.col("slope")
    trends = (
        series.filter(months_ahead <= 0)
        .groupBy("country_code")
        .agg(
            F.max_by("mrr", months_ahead).cast("double").alias("level"),
            F.max_by("running", months_ahead).alias("size"),
            F.coalesce(F.regr_slope("mrr", months_ahead), F.lit(0.0)).alias("slope"),
        )
        .filter(level > 0)
    )
    global_growth_rate = trends.agg(F.try_divide(F.sum(slope), F.sum(level))).scalar()
    credibility = F.col("size") / (F.col("size") + _CREDIBILITY_SUBSCRIPTIONS)
    blended_slope = credibility * slope + (1 - credibility) * level * global_growth_rate
    return (
        series.filter(months_ahead > 0)
        .join(trends, "country_code")
        .select(
            "country_code",
            "month_start",
            F.col("mrr").cast(MRR_TOTAL).alias("actual_mrr"),
            F.greatest(level + months_ahead * blended_slope, F.lit(0.0)).alias(
                "forecast_mrr"
            ),
        )
    )
