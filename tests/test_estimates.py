"""Check approximate aggregates, sampling and the tier model against exact reference results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import dropwhile

import pytest

from revspine.analytics import jobs as analytics
from revspine.audits import jobs as audits
from revspine.audits.invoices import stratified_sample
from revspine.finance import estimates
from revspine.finance import jobs as finance
from revspine.functions.dates import month_start
from revspine.models.billing import Billing
from tests.support import make_billing, invoice, get_reference_rows, collect_sorted_rows

STATES = ("enterprise", "pro", "starter", "lapsed")


@pytest.fixture(scope="module", params=["large", "odd"])
def source_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.05, abs=2
    )


def assert_quantiles(sorted_values: list, quantiles: dict) -> None:
    for probability, value in quantiles.items():
        assert (
            bisect_left(sorted_values, value)
            < probability * len(sorted_values) + 1e-9
            <= bisect_right(sorted_values, value) + 2e-9
        )


def test_billed_accounts_are_within_five_percent(spark, source_dir):
    estimated_df = finance.approx_billed_accounts(spark, source_dir)
    assert_close_counts(
        collect_sorted_rows(estimated_df),
        get_reference_rows(source_dir, "exact_billed_accounts"),
    )


def test_trailing_paid_accounts_are_within_five_percent(spark, source_dir):
    estimated_df = finance.approx_trailing_paid_accounts(spark, source_dir)
    assert_close_counts(
        collect_sorted_rows(estimated_df),
        get_reference_rows(source_dir, "exact_trailing_paid_accounts"),
    )


def test_days_to_pay_quantiles_match_exact_ranks(spark, source_dir):
    result = collect_sorted_rows(
        finance.approx_days_to_pay_quantiles(spark, source_dir)
    )
    for row, (month, currency, delays) in zip(
        result, get_reference_rows(source_dir, "sorted_days_to_pay"), strict=True
    ):
        assert row[:3] == (month, currency, len(delays))
        assert_quantiles(delays, dict(zip((0.5, 0.9, 0.99), row[3:])))


def test_mrr_quantiles_match_exact_ranks(spark, source_dir):
    result = collect_sorted_rows(
        analytics.approx_account_mrr_quantiles(spark, source_dir)
    )
    for row, (month, totals) in zip(
        result, get_reference_rows(source_dir, "sorted_account_mrr"), strict=True
    ):
        assert row[:3] == (month, len(totals), totals[-1])
        assert_quantiles(totals, dict(zip((0.25, 0.5, 0.9, 0.99), row[3:])))


def test_audit_sample_selects_up_to_25_distinct_invoices_per_stratum(spark, source_dir):
    samples_by_stratum = defaultdict(list)
    for month, status, *sample_row in collect_sorted_rows(
        audits.invoice_audit_sample(spark, source_dir)
    ):
        samples_by_stratum[month, status].append(sample_row)
    for month, status, stratum_ids in get_reference_rows(source_dir, "invoice_strata"):
        ranks, sampled_ids, stratum_sizes, weights = zip(
            *samples_by_stratum.pop((month, status))
        )
        sample_size = min(25, len(stratum_ids))
        assert (
            ranks == tuple(range(1, sample_size + 1))
            and len(set(sampled_ids) & set(stratum_ids)) == sample_size
        )
        assert set(zip(stratum_sizes, weights)) == {
            (len(stratum_ids), len(stratum_ids) / sample_size)
        }
    assert not samples_by_stratum


def test_audit_sample_is_uniform_across_invoice_ids(spark):
    months = [month_start(date(2000, 1, 1), offset) for offset in range(200)]
    invoices = [
        invoice(f"{number:02}", month)
        for month in months
        for number in [*range(50), *[0] * 20]
    ]
    sample_df = stratified_sample(
        make_billing(spark, raw_invoices=invoices)["stg_raw_invoices"]
    )
    selection_counts = Counter(collect_sorted_rows(sample_df, "invoice_id"))
    assert len(selection_counts) == 50 and all(
        70 < count < 130 for count in selection_counts.values()
    )


@pytest.mark.parametrize("analysis", [estimates.billed_accounts, stratified_sample])
def test_results_are_invariant_to_duplicates_and_row_order(spark, large_dir, analysis):
    invoices_df = Billing.read(spark, large_dir)["stg_raw_invoices"]
    shuffled_df = (
        invoices_df.union(invoices_df).repartition(5).sortWithinPartitions("amount")
    )
    assert collect_sorted_rows(
        analysis(shuffled_df).drop("invoice_count")
    ) == collect_sorted_rows(analysis(invoices_df).drop("invoice_count"))


@pytest.fixture(scope="module")
def tier_paths(source_dir) -> list[list[tuple]]:
    """Return each account's month-end (state, MRR) for May 2024 to May 2025, skipping months before its first tier."""
    accounts = get_reference_rows(source_dir, "monthly_account_tiers")
    paths = (
        dropwhile(lambda snapshot: not snapshot[0], zip(tiers, mrr))
        for _, tiers, mrr in accounts
    )
    return [[(tier or "lapsed", mrr) for tier, mrr in path][-13:] for path in paths]


@pytest.fixture(scope="module")
def shares(tier_paths) -> Counter:
    transitions = Counter(
        (current[0], following[0])
        for path in tier_paths
        for current, following in zip(path, path[1:])
    )
    return Counter(
        {
            pair: n / sum(transitions[pair[0], target] for target in STATES)
            for pair, n in transitions.items()
        }
    )


def test_tier_projection_applies_transition_probabilities_monthly(
    spark, source_dir, tier_paths, shares
):
    result = {
        (horizon, state): count
        for horizon, state, count in collect_sorted_rows(
            analytics.tier_projection(spark, source_dir)
        )
    }
    account_counts, expected = Counter(path[-1][0] for path in tier_paths if path), {}
    for horizon in range(25):
        expected |= {(horizon, state): account_counts[state] for state in STATES}
        account_counts = {
            target: sum(
                account_counts[state] * shares[state, target] for state in STATES
            )
            for target in STATES
        }
    assert result == pytest.approx(expected)


def test_lifetime_values_satisfy_bellman_equation(
    spark, source_dir, tier_paths, shares
):
    result = collect_sorted_rows(analytics.tier_lifetime_value(spark, source_dir))
    ltv_by_state = {state: ltv for state, *_, ltv in result}
    assert set(ltv_by_state) == {state for state, _ in shares}
    for state, count, mean_mrr, ltv in result:
        observed_mrr = [
            mrr
            for path in tier_paths
            for observed_state, mrr in path[:-1]
            if observed_state == state
        ]
        assert (count, mean_mrr) == pytest.approx(
            (len(observed_mrr), sum(observed_mrr) / len(observed_mrr))
        )
        assert ltv == pytest.approx(
            mean_mrr
            + 0.99
            * sum(
                shares[state, target] * ltv_by_state[target] for target in ltv_by_state
            )
        )
