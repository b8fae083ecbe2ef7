"""Markov chain model of account transitions between plan tiers.

Spark aggregates all accounts into transition counts between four states. Only those counts, at most
32 rows, are collected to the driver to solve the chain.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspine.functions.dates import last_closed_month, month_start
from revspine.functions.vocabulary import PLAN_NAMES
from revspine.models.monthly import get_month_intervals
from revspine.operators.frames import from_rows
from revspine.operators.intervals import explode_months, sum_over_intervals

STATES = (*PLAN_NAMES, "lapsed")

OBSERVED_MONTHS = 12
PROJECTED_MONTHS = 24
MONTHLY_DISCOUNT_FACTOR = 0.99


@dataclass(frozen=True)
class TierChain:
    """Observed month-to-month tier transitions. All arrays are indexed in ``STATES`` order."""

    spark: SparkSession
    moves: np.ndarray
    mrr_before_move: np.ndarray
    latest_accounts: np.ndarray

    @classmethod
    def observe(
        cls,
        subscriptions: DataFrame,
        as_of: date,
        lookback_months: int = OBSERVED_MONTHS,
    ) -> "TierChain":
        """Fit the chain by counting transitions between the last ``lookback_months`` + 1 closed month ends."""
        latest_month = last_closed_month(as_of)
        transition_counts = (
            _compute_monthly_transitions(
                subscriptions, month_start(latest_month, -lookback_months), latest_month
            )
            .groupBy(
                (F.col("month_start") == latest_month).alias("is_latest"),
                "state",
                "next_state",
            )
            .agg(
                F.sum("accounts").alias("accounts"),
                F.sum("mrr").cast("double").alias("mrr"),
            )
        )
        num_states = len(STATES)
        chain = cls(
            subscriptions.sparkSession,
            np.zeros((num_states, num_states)),
            np.zeros(num_states),
            np.zeros(num_states),
        )
        for row in transition_counts.collect():
            source_index = STATES.index(row.state)
            if row.is_latest:
                chain.latest_accounts[source_index] += row.accounts
            else:
                chain.moves[source_index, STATES.index(row.next_state)] = row.accounts
                chain.mrr_before_move[source_index] += row.mrr
        return chain

    def projection(self, horizon_months: int = PROJECTED_MONTHS) -> DataFrame:
        """Project the expected distribution of current accounts across states for each month of the horizon."""
        unobserved_self_loops = np.diag(self.moves.sum(axis=1) == 0)
        transition_matrix = self._shares() + unobserved_self_loops
        rows = [
            (months_ahead, state, float(accounts))
            for months_ahead in range(horizon_months + 1)
            for state, accounts in zip(
                STATES,
                self.latest_accounts
                @ np.linalg.matrix_power(transition_matrix, months_ahead),
            )
        ]
        return from_rows(
            self.spark, rows, "months_ahead int, state string, expected_accounts double"
        )

    def lifetime_values(
        self, discount_factor: float = MONTHLY_DISCOUNT_FACTOR
    ) -> DataFrame:
        """Compute account lifetime value (expected discounted MRR) per observed state, including reactivations."""
        transition_counts = self.moves.sum(axis=1)
        mean_mrr = self.mrr_before_move / np.maximum(transition_counts, 1)
        ltv_by_state = np.linalg.solve(
            np.eye(len(STATES)) - discount_factor * self._shares(), mean_mrr
        )
        rows = [
            (state, int(count), float(mrr), float(ltv))
            for state, count, mrr, ltv in zip(
                STATES, transition_counts, mean_mrr, ltv_by_state
            )
            if count
        ]
        schema = "state string, transition_count long, mean_mrr double, lifetime_value double"
        return from_rows(self.spark, rows, schema)

    def _shares(self) -> np.ndarray:
        return self.moves / np.maximum(self.moves.sum(axis=1, keepdims=True), 1)


def _compute_monthly_transitions(
    subscriptions: DataFrame, since: date, through: date
) -> DataFrame:
    """Return account counts and MRR by month, state (highest active tier or ``lapsed``) and next month's state."""
    tier_indicators = {
        tier: (F.col("plan_name") == tier).cast("int") for tier in PLAN_NAMES
    }
    highest_tier = F.coalesce(
        *(F.when(F.col(tier) > 0, tier) for tier in reversed(PLAN_NAMES))
    )
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    state_intervals = (
        sum_over_intervals(
            get_month_intervals(subscriptions),
            ["account_id"],
            mrr=F.col("mrr_amount"),
            **tier_indicators
        )
        .withColumn(
            "state",
            F.coalesce(
                highest_tier,
                F.when(F.count(highest_tier).over(account_window) > 0, "lapsed"),
            ),
        )
        .withColumn("state_after", F.lead("state").over(account_window))
        .filter(F.col("state").isNotNull())
        .groupBy("valid_from", "valid_to", "state", "state_after")
        .agg(F.count("*").alias("accounts"), F.sum("mrr").alias("mrr"))
    )
    is_interval_end = F.add_months("month_start", 1) == F.col("valid_to")
    return explode_months(state_intervals, through, since).withColumn(
        "next_state",
        F.when(is_interval_end, F.col("state_after")).otherwise(F.col("state")),
    )
