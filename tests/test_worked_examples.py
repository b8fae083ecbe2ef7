"""Tests against hand-calculated results for small synthetic datasets with boundary dates, nulls and duplicates."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from revspine.jobs import JOBS
from tests.support import (
    make_change,
    invoice,
    collect_sorted_rows,
    subscription,
    write_sources,
)

JAN, FEB, MAR, APR, MAY, JUN, JUL = (date(2025, month, 1) for month in range(1, 8))
ANNUAL = {"plan_interval": "annual"}


def day(month: int, day_of_month: int) -> date:
    return date(2025, month, day_of_month)


def rate(
    rate_date: str, rate_to_usd: str | int | None, currency: str | None = "EUR"
) -> dict:
    return {"rate_date": rate_date, "currency": currency, "rate_to_usd": rate_to_usd}


def account(
    account_id: str | None,
    country: str | None,
    created_at: str | None,
    status: str | None,
) -> dict:
    return {
        "account_id": account_id,
        "country": country,
        "created_at": created_at,
        "status": status,
    }


# Month-end MRR from March to June. A: 100, 100, 300, 300. B: 50, 0, 0, 80. C: 0, 20, 20, 20.
GROWTH_SOURCES = {
    "raw_accounts": [
        account("A", "us", "2025-02-08 23:00", "active"),
        account("A", "DE", "2025-03-01 00:00", "Trial"),
        account("B", None, "2025-02-28 12:00", "active"),
        account("D", "FR", "2025-02-01 00:00", "cancelled"),
        account(None, "FR", "2025-02-01 00:00", "active"),
    ],
    "raw_subscriptions": [
        subscription("A1", "A", 100, "2025-03-10", "2025-05-31"),
        subscription("A2", "A", 3600, "2025-05-31", plan_name="Enterprise", **ANNUAL),
        subscription(
            "B1", "B", 50, "2025-03-31", "2025-04-30", cancelled_at="2025-05-01 00:00"
        ),
        subscription("B2", "B", 80, "2025-06-15", "2025-08-01"),
        *[subscription("C1", "C", 10, "2025-04-01")] * 2,
        subscription("N", None, 7, "2025-06-16"),
    ],
    "raw_invoices": [
        *[invoice("1", "2025-01-01", "failed", account_id="B")] * 2,
        invoice("2", "2025-03-15", "Failed"),
        invoice("3", "2025-03-14", "failed", account_id="D"),
        invoice("4", "2025-07-01", "failed", account_id=None),
        invoice("5", None, amount=40),
    ],
    "subscription_changes": [
        make_change(
            2, "2025-07-02", subscription("B1", "C", 50, "2025-03-31", "2025-04-30")
        ),
        make_change(
            1,
            "2025-07-02",
            subscription("B1", "B", 999, "2025-03-31"),
            loaded_at="2025-07-09",
        ),
        make_change(3, "2025-07-03", {"subscription_id": "A2"}, is_deleted=True),
    ],
}

BILLING_SOURCES = {
    "raw_accounts": [account("A", None, None, None)] * 2,
    "raw_subscriptions": [
        subscription("S", "A", 100, "2025-01-31", "2025-05-31"),
        *[subscription("Y", "A", 1000, "2025-04-01", **ANNUAL)] * 2,
    ],
    "raw_exchange_rates": [
        rate("2024-04-01", 1),
        rate("2025-04-30", 2),
        rate("2025-05-01", 3, "eur"),
    ],
    "raw_invoices": [
        invoice(
            "1",
            "2025-04-01",
            subscription_id="Y",
            amount=1000,
            paid_at="2025-04-30 23:59",
        ),
        invoice(
            "2", "2025-04-30", currency="EUR", amount=40, paid_at="2025-05-01 00:00"
        ),
        *[invoice("3", "2025-05-16", "pending")] * 2,
        invoice("4", "2025-05-15", "failed", currency="EUR"),
        invoice("5", "2025-05-31", "failed", account_id="X", amount=10),
    ],
}

DIRTY_SOURCES = {
    "raw_accounts": [
        account("A", None, None, "Active"),
        account("A", None, None, " trial"),
        {},
    ],
    "raw_subscriptions": [subscription("S", "a", 0, "2025-01-01"), {}],
    "raw_exchange_rates": [
        rate("2025-01-01", 2),
        rate("2025-01-01", -1, "eur"),
        rate("2025-01-02", "0.000001"),
    ],
    "raw_invoices": [
        invoice("I", "2025-01-01", "", currency="EUR", subscription_id="T")
    ]
    * 2,
}

EXAMPLES = {
    "mrr_bridge": (
        GROWTH_SOURCES,
        [
            (MAR, 0, 150, 0, 0, 0, 0, 0, 150, None),
            (APR, 150, 20, 0, 0, 0, -50, 0, 120, 0.4),
            (MAY, 120, 0, 0, 200, 0, 0, 0, 320, None),
            (JUN, 320, 0, 80, 0, 0, 0, 0, 400, None),
        ],
    ),
    "account_counts_by_month": (
        GROWTH_SOURCES,
        [
            (MAR, 2, 2, 0, None, 75),
            (APR, 2, 1, 1, 0.5, 60),
            (MAY, 2, 0, 0, 0, 160),
            (JUN, 3, 1, 0, 0, 400 / 3),
        ],
    ),
    "mrr_concentration": (
        {
            "raw_subscriptions": [
                subscription(None, account_id, 10, "2025-06-30")
                for account_id in ("A", "A", "B", "C", None)
            ]
        },
        [(JUN, 3, 40, 1, 1, 20 / 120)],
    ),
    "top_mrr_movers": (
        GROWTH_SOURCES,
        [
            (MAR, "gain", 1, "A", 100, 100),
            (MAR, "gain", 2, "B", 50, 50),
            (APR, "gain", 1, "C", 20, 20),
            (APR, "loss", 1, "B", -50, 0),
            (MAY, "gain", 1, "A", 200, 300),
            (JUN, "gain", 1, "B", 80, 80),
        ],
    ),
    "arr_by_cohort": (
        GROWTH_SOURCES,
        [
            (MAR, 0, 2, 2, 1800, 1),
            (MAR, 1, 2, 1, 1200, 2 / 3),
            (MAR, 2, 2, 1, 3600, 2),
            (MAR, 3, 2, 2, 4560, 38 / 15),
            *((APR, cohort_age, 1, 1, 240, 1) for cohort_age in range(3)),
        ],
    ),
    "paying_spells": (
        GROWTH_SOURCES,
        [
            ("A", 1, MAR, JUN, 4, 100, 300, 300, None, True),
            ("B", 1, MAR, MAR, 1, 50, 50, 50, None, False),
            ("B", 2, JUN, JUN, 1, 80, 80, 80, 2, True),
            ("C", 1, APR, JUN, 3, 20, 20, 20, None, True),
        ],
    ),
    "plan_tier_churn": (
        GROWTH_SOURCES,
        [
            (APR, "pro", 2, 0, 1, 50, 0.5),
            (MAY, "pro", 3, 1, 0, 0, 0),
            (JUN, "enterprise", 1, 0, 0, 0, 0),
            (JUN, "pro", 2, 0, 0, 0, 0),
        ],
    ),
    "churn_after_failed_invoice": (
        GROWTH_SOURCES,
        [
            (APR, True, 2, 1, 50, 0.5),
            *(
                (month, had_failure, 1, 0, 0, 0)
                for month in (MAY, JUN)
                for had_failure in (False, True)
            ),
        ],
    ),
    "plan_change_paths": (
        GROWTH_SOURCES,
        [
            ("pro", "enterprise", "upgrade", 1, 1, 200, 82),
            ("pro", "pro", "upgrade", 1, 1, 30, 76),
        ],
    ),
    "subscription_survival": (
        GROWTH_SOURCES,
        [("pro", "monthly", 30, 4, 1, 0.75), ("pro", "monthly", 82, 1, 1, 0)],
    ),
    "subscription_lineage": (
        GROWTH_SOURCES,
        [
            ("A1", None, "A1", 0, day(3, 10)),
            ("A2", "A1", "A1", 1, day(3, 10)),
            ("B1", None, "B1", 0, day(3, 31)),
            ("B2", None, "B2", 0, day(6, 15)),
            ("C1", None, "C1", 0, APR),
            ("N", None, "N", 0, day(6, 16)),
        ],
    ),
    "signup_conversion": (GROWTH_SOURCES, [(FEB, 3, 2, 1, 2 / 3, 30.5)]),
    "account_summary": (
        GROWTH_SOURCES,
        [
            ("A", "DE", 2, day(3, 10), 300, 2, 1, 40, day(3, 15)),
            ("B", None, 2, day(3, 31), 0, 2, 2, 0, JAN),
            ("D", "FR", 0, None, 0, 1, 1, 0, day(3, 14)),
        ],
    ),
    "committed_mrr": (
        {
            "raw_subscriptions": [
                subscription(
                    "1", "A", 10, "2025-06-30", "2025-08-31", cancelled_at="2025-06-01"
                ),
                *[subscription("2", "A", 20, "2026-05-31", plan_name=None)] * 2,
                subscription("3", None, 40, "2025-01-01"),
            ]
        },
        [
            (JUN, "pro", 1, 10, 10),
            (JUL, "pro", 1, 10, 10),
            (date(2026, 5, 1), None, 2, 40, 0),
        ],
    ),
    "mrr_change_causes": (
        {
            "raw_subscriptions": [
                subscription("1", "A", 100, "2025-01-01", "2025-02-28"),
                subscription("2", "A", 110, "2025-02-28", "2025-03-01"),
                subscription("3", "A", 1200, "2025-03-01", "2025-04-10", **ANNUAL),
                subscription("4", "A", 300, "2025-04-10", plan_name="enterprise"),
                *[subscription("5", "A", 5, "2025-05-31")] * 2,
                subscription("6", None, 9, "2025-06-01"),
            ]
        },
        [
            (FEB, "expansion", "price", 1, 10),
            (MAR, "contraction", "billing_interval", 1, -10),
            (APR, "expansion", "tier", 1, 200),
            (MAY, "expansion", "subscription_count", 1, 10),
        ],
    ),
    "annual_revenue_retention": (
        {
            "raw_subscriptions": [
                subscription("1", "A", 100, "2024-06-30"),
                *[subscription("2", "A", 25, "2025-06-30")] * 2,
                subscription("3", "B", 100, "2024-06-01", "2025-06-30"),
                subscription("4", "C", 100, "2024-07-01"),
            ]
        },
        [(JUN, 2, 200, 150, 100, 0.75, 0.5)],
    ),
    "daily_mrr": (
        {
            "raw_subscriptions": [
                subscription("1", None, 10, "2025-06-13", "2025-06-15", plan_name=None)
            ]
            * 2
        },
        [
            (day(6, 13), None, 2, 20, 20),
            (day(6, 14), None, 2, 20, 0),
            (day(6, 15), None, 0, 0, -20),
        ],
    ),
    "mrr_by_country_and_plan": (
        {
            **GROWTH_SOURCES,
            "raw_subscriptions": [
                subscription(None, account_id, 10, "2025-06-30")
                for account_id in ("A", "A", "B", None)
            ],
        },
        [
            (JUN, "country", "DE", None, 20, 1),
            (JUN, "country", None, None, 10, 1),
            (JUN, "country_plan", "DE", "pro", 20, 1),
            (JUN, "country_plan", None, "pro", 10, 1),
            (JUN, "plan", None, "pro", 30, 2),
            (JUN, "total", None, None, 30, 2),
        ],
    ),
    "upcoming_renewals": (
        {
            "raw_invoices": GROWTH_SOURCES["raw_invoices"] * 2,
            "raw_subscriptions": [
                subscription(month_day, account_id, 12, f"2024-{month_day}", **ANNUAL)
                for month_day, account_id in (
                    ("06-15", "A"),
                    ("06-16", None),
                    ("09-13", "A"),
                    ("09-14", "A"),
                )
            ],
        },
        [
            ("06-16", None, "pro", 12, day(6, 16), 1, 0),
            ("09-13", "A", "pro", 12, day(9, 13), 90, 1),
        ],
    ),
    "failed_invoice_exposure": (GROWTH_SOURCES, [(2, 1, 300, 300 / 327)]),
    "mrr_restatements": (
        GROWTH_SOURCES,
        [("A", MAY, 300, 0, -300), ("B", MAR, 50, 0, -50), ("C", MAR, 0, 50, 50)],
    ),
    "account_status_mismatch": (
        GROWTH_SOURCES,
        [("A", "trial", 1, 300), ("B", "active", 0, 0)],
    ),
    "active_definition_gap": (
        GROWTH_SOURCES,
        [
            ("active_only", "pro", 1, 7),
            ("both", "enterprise", 1, 300),
            ("both", "pro", 2, 20),
            ("ends_later", "pro", 1, 80),
        ],
    ),
    "subscription_end_state_audit": (
        GROWTH_SOURCES,
        [
            (False, False, 4, 0, 0, 0, 0),
            (True, False, 2, 1, 0, 0, 0),
            (True, True, 1, 0, 0, 0, 1),
        ],
    ),
    "overlapping_subscriptions": (BILLING_SOURCES, [("A", 2, APR, APR, 60)]),
    "revenue_recognition": (
        BILLING_SOURCES,
        [
            (APR, 1080, Decimal("163.33"), Decimal("916.67")),
            (MAY, 200, Decimal("283.33"), Decimal("833.33")),
            (JUN, 0, Decimal("83.33"), 750),
        ],
    ),
    "days_sales_outstanding": (
        BILLING_SOURCES,
        [(APR, 1080, 1, 80, 80 / 1080 * 30), (MAY, 210, 3, 210, 31)],
    ),
    "receivables_aging": (
        BILLING_SOURCES,
        [("A", 3, 1, 31, 200, 0, 0, 0, 200), ("X", 1, 0, 15, 10, 0, 0, 0, 10)],
    ),
    "unbilled_subscription_periods": (
        BILLING_SOURCES,
        [("S", due_date, 100) for due_date in (day(1, 31), day(2, 28), day(3, 31))],
    ),
    "price_realization": (
        BILLING_SOURCES,
        [(APR, "pro", 2, 1, 1100, 1080, 108 / 110), (MAY, "pro", 3, 1, 300, 210, 0.7)],
    ),
    "constant_currency_billings": (
        BILLING_SOURCES,
        [
            (APR, "EUR", 1, 0, 80, 40, 40),
            (APR, "USD", 1, 0, 1000, 1000, 0),
            (MAY, "EUR", 1, 0, 300, 100, 200),
            (MAY, "USD", 3, 0, 210, 210, 0),
        ],
    ),
    "monthly_billings_usd": (
        BILLING_SOURCES,
        [
            (APR, "EUR", "paid", 1, 0, 1, 40, 80),
            (APR, "USD", "paid", 1, 0, 1, 1000, 1000),
            (MAY, "EUR", "failed", 1, 1, 1, 100, 0),
            (MAY, "USD", "failed", 1, 0, 1, 10, 10),
            (MAY, "USD", "pending", 2, 0, 1, 200, 200),
        ],
    ),
    "invoice_usd_carried_rate": (
        BILLING_SOURCES,
        [
            ("1", "USD", APR, 1000, None, None, None, 1000),
            ("2", "EUR", day(4, 30), 40, day(4, 30), 2, 0, 80),
            *[("3", "USD", day(5, 16), 100, None, None, None, 100)] * 2,
            ("4", "EUR", day(5, 15), 100, MAY, 3, 14, 300),
            ("5", "USD", day(5, 31), 10, None, None, None, 10),
        ],
    ),
    "realized_fx_gain": (BILLING_SOURCES, [(MAY, "EUR", 1, 0, 80, 120, 40)]),
    "fx_rate_gaps": (BILLING_SOURCES, [("EUR", day(5, 2), day(5, 15), 14, 1)]),
    "invoices_outside_subscription": (
        {
            **BILLING_SOURCES,
            "raw_invoices": [
                *BILLING_SOURCES["raw_invoices"],
                *[invoice("6", "2025-05-31")] * 2,
                invoice("7", None),
            ],
        },
        [
            ("5", "X", "S", day(5, 31), "wrong_account"),
            *[("6", "A", "S", day(5, 31), "outside_period")] * 2,
        ],
    ),
    "month_end_close": (
        BILLING_SOURCES,
        [
            *((month, 100, 0, 0, 0, 0) for month in (JAN, FEB, MAR)),
            (APR, Decimal("266.6666666666"), 1080, 1000, 0, 0),
        ]
        + [(MAY, Decimal("166.6666666666"), 210, 80, 1, 1)],
    ),
    "account_statements": (
        {
            "raw_invoices": [
                invoice("1", "2025-02-01", "failed"),
                invoice("1", "2025-02-01", paid_at="2025-01-31 23:59"),
                invoice("2", "2025-06-15", amount=30),
                invoice("3", "2025-06-15", amount=5, paid_at="2025-06-16 00:00"),
                invoice("4", "2025-01-01", "void"),
                invoice(None, "2025-01-01"),
            ]
        },
        [
            ("A", "USD", 1, day(1, 31), "payment", "1", -100, -100),
            ("A", "USD", 2, FEB, "charge", "1", 100, 0),
            ("A", "USD", 3, day(6, 15), "charge", "2", 30, 30),
            ("A", "USD", 4, day(6, 15), "charge", "3", 5, 35),
            ("A", "USD", 5, day(6, 15), "payment", "2", -30, 5),
        ],
    ),
    "double_billed_invoices": (
        {
            "raw_invoices": [
                invoice(invoice_id, "2025-01-01")
                for invoice_id in ("2", "10", "10", None)
            ]
            + [invoice("3", "2025-01-01", "failed"), *[invoice("4", "2025-01-02")] * 2]
        },
        [("S", JAN, "USD", 100, 3, "10", 2, 100)],
    ),
    "failed_invoice_streaks": (
        {
            "raw_invoices": [
                invoice(None, month, "failed") for month in (JAN, MAR, APR, MAY, MAY)
            ]
            + [invoice(None, FEB, "pending"), invoice(None, APR, "paid")]
        },
        [("S", JAN, MAR, 2, APR)],
    ),
    "check_not_null": (
        DIRTY_SOURCES,
        [("raw_accounts", "account_id", None, None)]
        + [
            ("raw_subscriptions", column, None, None)
            for column in ("plan_interval", "start_date", "subscription_id")
        ],
    ),
    "check_unique_ids": (
        DIRTY_SOURCES,
        [("raw_accounts", "A", 2, 2), ("raw_invoices", "I", 2, 1)],
    ),
    "check_unique_rate_days": (DIRTY_SOURCES, [(JAN, "EUR", 2, -1, 2, 2)]),
    "check_accepted_values": (
        DIRTY_SOURCES,
        [("account_status", " trial", 1), ("invoice_status", "", 2)],
    ),
    "check_accepted_range": (
        DIRTY_SOURCES,
        [
            ("raw_exchange_rates", "rate_to_usd", "EUR", JAN, -1),
            ("raw_subscriptions", "plan_price", "S", JAN, 0),
        ],
    ),
    "check_relationships": (
        DIRTY_SOURCES,
        [
            ("raw_invoices", "subscription_id", "T", 2),
            ("raw_subscriptions", "account_id", "a", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected jobs' rows. Jobs run concurrently because planning dominates on small tables."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    source_dirs = {
        job: write_sources(tmp_path_factory.mktemp(job), **EXAMPLES[job][0])
        for job in selected_jobs
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            job: pool.submit(
                lambda job_name: collect_sorted_rows(
                    JOBS[job_name](spark, source_dirs[job_name])
                ),
                job,
            )
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_expected_rows(results, job):
    rows = results[job].result()
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]
    assert approx_rows == EXAMPLES[job][1]
