"""Silver models at account-month grain: the date spine, month-end MRR and MRR movement.

A subscription counts toward a month if it is active on the month's last day, that is, from its
start month (inclusive) to its end month (exclusive). Each row therefore adds its MRR in one
month and subtracts it in another. These deltas are pre-aggregated per account and month before
any shuffle, which leaves even the largest account at most one row per month, and a running sum
turns them into *steps*: month intervals with constant MRR. The dense account-month rows are
generated from these intervals last, and are never shuffled or joined.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.functions.dates import truncate_to_month
from revspine.models.model import SILVER, Model, run_query
from revspine.operators.intervals import filter_non_empty

_CURRENT_MONTH_SQL = "trunc(DATE '{as_of}', 'month')"

# Rows that count toward no month still add their account to the spine: they become a zero-MRR
# interval starting in the current month.
_MONTH_INTERVALS_SQL = f"""
    FROM {{int_subscription_priced}}
    |> EXTEND trunc(start_date, 'month') AS opens, trunc(end_date, 'month') AS closes
    |> EXTEND account_id IS NOT NULL AND opens <= {_CURRENT_MONTH_SQL}
              AND (closes IS NULL OR closes > opens) AS counts
    |> SELECT account_id,
              IF(counts, subscription_id, NULL) AS subscription_id,
              IF(counts, opens, {_CURRENT_MONTH_SQL}) AS opens,
              least(IF(counts, closes, NULL), add_months({_CURRENT_MONTH_SQL}, 1)) AS closes,
              IF(counts, coalesce(mrr_amount, 0.0), 0.0) AS mrr
"""

_MRR_DELTAS_SQL = f"""
    {_MONTH_INTERVALS_SQL}
    |> SELECT account_id, stack(2, opens, mrr, closes, -mrr) AS (valid_from, mrr)
    |> WHERE valid_from <= {_CURRENT_MONTH_SQL}
    |> AGGREGATE sum(mrr)::DECIMAL(28, 10) AS mrr_change GROUP BY account_id, valid_from
"""

# Adaptive query execution (AQE) sizes a stage by its input and cannot know that each account is about
# to explode into one row per month. An explicit partition count stops it from coalescing partitions.
_REPARTITION_BY_ACCOUNT_SQL = "|> SELECT /*+ REPARTITION({partitions}, account_id) */ *"

_MRR_INTERVALS_SQL = """
    |> SELECT account_id, valid_from, mrr_change,
              lead(valid_from) OVER history AS valid_to,
              lag(valid_from) OVER history IS NULL AS is_first,
              (sum(mrr_change) OVER history)::DECIMAL(27, 10) AS current_mrr
       WINDOW history AS (PARTITION BY account_id ORDER BY valid_from)
    |> EXTEND (current_mrr - mrr_change)::DECIMAL(27, 10) AS previous_mrr,
              min(IF(current_mrr > 0, valid_from, NULL))
                  OVER (PARTITION BY account_id ORDER BY valid_from) AS first_paid_month
    |> EXTEND CASE
                  WHEN least(current_mrr, previous_mrr) < 0 OR greatest(current_mrr, previous_mrr) = 0
                      THEN 'no_activity'
                  WHEN previous_mrr = 0 THEN IF(valid_from = first_paid_month, 'new', 'reactivated')
                  WHEN current_mrr = 0 THEN 'churned'
                  ELSE decode(sign(mrr_change), 1, 'expansion', -1, 'contraction', 'retained')
              END AS mrr_movement_category
"""

# Explode each interval into one row per month. ``age`` is the month offset from the interval start. An
# account's first interval also emits the inactive months back to the start of the spine, with a negative age.
_EXPLODE_MONTHS_SQL = f"""
    |> EXTEND (SELECT min(month_start) FROM {{int_date_spine}}) AS calendar_start
    |> SELECT *, explode(sequence(
           IF(is_first, months_between(calendar_start, valid_from)::INT, 0),
           months_between(coalesce(valid_to, add_months({_CURRENT_MONTH_SQL}, 1)), valid_from)::INT - 1
       )) AS age
    |> EXTEND add_months(valid_from, age) AS month_start
    |> EXTEND last_day(month_start) AS month_end
"""

MONTH_SPINE = Model(
    name="int_date_spine",
    layer=SILVER,
    description="The calendar of months from the earliest subscription start through the current month.",
    columns=("month_start", "month_end"),
    inputs=("stg_raw_subscriptions",),
    query=f"""
        FROM {{stg_raw_subscriptions}}
        |> AGGREGATE trunc(min(start_date), 'month') AS first_month
        |> WHERE first_month <= {_CURRENT_MONTH_SQL}
        |> SELECT first_month, explode(sequence(0, months_between({_CURRENT_MONTH_SQL}, first_month)::INT)) AS age
        |> SELECT add_months(first_month, age) AS month_start
        |> EXTEND last_day(month_start) AS month_end
    """,
)

ACCOUNT_MONTHS = Model(
    name="int_account_months",
    layer=SILVER,
    description="A row for every month and every account that has any subscription.",
    columns=("account_id", "month_start", "month_end"),
    inputs=("int_subscription_priced", "int_date_spine"),
    query=f"""
        FROM {{int_subscription_priced}}
        |> SELECT /*+ REPARTITION({{partitions}}) */ DISTINCT account_id
        |> EXTEND (SELECT nullif(count(*), 0)::INT FROM {{int_date_spine}}) AS month_count
        |> SELECT account_id, explode(sequence(1 - month_count, 0)) AS age
        |> EXTEND add_months({_CURRENT_MONTH_SQL}, age) AS month_start
        |> EXTEND last_day(month_start) AS month_end
    """,
)

# To count a duplicate subscription ID once, its intervals are sorted and each counts only
# from the month in which all earlier ones have ended.
ACCOUNT_MONTHLY_MRR = Model(
    name="int_account_monthly_mrr",
    layer=SILVER,
    description="MRR and running subscriptions of each account at each month end; overlaps add up.",
    columns=(
        "account_id",
        "month_start",
        "month_end",
        "total_mrr",
        "active_subscription_count",
    ),
    inputs=("int_subscription_priced", "int_date_spine"),
    query=f"""
        {_MONTH_INTERVALS_SQL}
        |> AGGREGATE sum(mrr) AS mrr GROUP BY account_id, subscription_id, opens, closes
        |> EXTEND greatest(opens, max(closes) OVER (
               PARTITION BY account_id, subscription_id ORDER BY opens, closes
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) AS counted_from
        |> EXTEND IF(subscription_id IS NOT NULL AND counted_from < closes, 1, 0) AS counted
        |> SELECT account_id, inline(array(
               (opens AS valid_from, mrr AS mrr, 0 AS counted),
               (counted_from AS valid_from, 0.0 AS mrr, counted AS counted),
               (closes AS valid_from, -mrr AS mrr, -counted AS counted)
           ))
        |> WHERE valid_from <= {_CURRENT_MONTH_SQL}
        |> AGGREGATE sum(mrr) AS mrr, sum(counted) AS counted GROUP BY account_id, valid_from
        {_REPARTITION_BY_ACCOUNT_SQL}
        |> SELECT account_id, valid_from,
                  lead(valid_from) OVER history AS valid_to,
                  lag(valid_from) OVER history IS NULL AS is_first,
                  (sum(mrr) OVER history)::DECIMAL(27, 10) AS mrr,
                  sum(counted) OVER history AS counted
           WINDOW history AS (PARTITION BY account_id ORDER BY valid_from)
        {_EXPLODE_MONTHS_SQL}
        |> EXTEND IF(age < 0, 0, mrr) AS total_mrr, IF(age < 0, 0, counted) AS active_subscription_count
    """,
)

MRR_MOVEMENT = Model(
    name="int_mrr_movement",
    layer=SILVER,
    description="Month-end MRR of each account next to that of the month before, with the kind of change.",
    columns=(
        "account_id",
        "month_start",
        "month_end",
        "current_mrr",
        "previous_mrr",
        "mrr_change",
        "mrr_movement_category",
    ),
    inputs=("int_subscription_priced", "int_date_spine"),
    query=f"""
        {_MRR_DELTAS_SQL}
        {_REPARTITION_BY_ACCOUNT_SQL}
        {_MRR_INTERVALS_SQL}
        |> EXTEND IF(current_mrr > 0, 'retained', 'no_activity') AS settled_category
        {_EXPLODE_MONTHS_SQL}
        |> SELECT account_id, month_start, month_end,
                  IF(age < 0, 0, current_mrr) AS current_mrr,
                  CASE WHEN age < 0 THEN 0 WHEN age = 0 THEN previous_mrr ELSE current_mrr END AS previous_mrr,
                  IF(age = 0, mrr_change, 0) AS mrr_change,
                  CASE WHEN age < 0 THEN 'no_activity' WHEN age = 0 THEN mrr_movement_category
                       ELSE settled_category END AS mrr_movement_category
    """,
)

MODELS = (MONTH_SPINE, ACCOUNT_MONTHS, ACCOUNT_MONTHLY_MRR, MRR_MOVEMENT)


def mrr_steps(subscriptions_df: DataFrame, as_of: date) -> DataFrame:
    """Return the account-month fact in sparse form: one row per account and interval of constant MRR.

    ``current_mrr`` applies to the months ``[valid_from, valid_to)``. ``previous_mrr``,
    ``mrr_change`` and ``mrr_movement_category`` describe the interval's first month, and
    ``first_paid_month`` is the account's first month with positive MRR as of that interval.
    """
    with_account_df = subscriptions_df.filter(F.col("account_id").isNotNull())
    return run_query(
        _MRR_DELTAS_SQL + _MRR_INTERVALS_SQL,
        as_of,
        int_subscription_priced=with_account_df,
    ).drop("is_first")


def get_month_intervals(subscriptions_df: DataFrame) -> DataFrame:
    """Return the subscription rows that count toward at least one month, with those months as an interval."""
    return filter_non_empty(
        subscriptions_df.filter(F.col("account_id").isNotNull()).withColumns(
            {
                "valid_from": truncate_to_month("start_date"),
                "valid_to": truncate_to_month("end_date"),
            }
        )
    )
