"""The 65 data quality checks, grouped by layer and relation."""

from collections.abc import Mapping, Sequence
from datetime import date

from revspine.functions.vocabulary import (
    ACCOUNT_STATUSES,
    INVOICE_STATUSES,
    MOVEMENT_CATEGORIES,
    PLAN_INTERVALS,
    PLAN_NAMES,
)
from revspine.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    ConvertedToUsd,
    MonthlyGrain,
    MovementConsistency,
    NotNull,
    Reconciliation,
    Relationship,
    Unique,
    UniqueCombination,
)

Suite = Mapping[str, Sequence[Check]]


def _not_null_checks(*columns: str) -> list[Check]:
    return [NotNull(column) for column in columns]


def _primary_key_checks(column: str) -> list[Check]:
    return [NotNull(column), Unique(column)]


_ACCOUNT_MONTH_GRAIN = MonthlyGrain("account_id", "month_start")

BRONZE_CHECKS: Suite = {
    "stg_raw_accounts": [
        *_primary_key_checks("account_id"),
        AcceptedValues("account_status", ACCOUNT_STATUSES),
    ],
    "stg_raw_subscriptions": [
        *_primary_key_checks("subscription_id"),
        *_not_null_checks("plan_interval", "start_date"),
        AcceptedValues("plan_name", PLAN_NAMES),
        AcceptedValues("plan_interval", PLAN_INTERVALS),
        AcceptedRange("plan_price"),
        Relationship("account_id", "stg_raw_accounts"),
    ],
    "stg_raw_invoices": [
        *_primary_key_checks("invoice_id"),
        *_not_null_checks(
            "account_id",
            "subscription_id",
            "currency",
            "invoice_status",
            "invoice_date",
        ),
        AcceptedValues("invoice_status", INVOICE_STATUSES),
        AcceptedRange("amount"),
        Relationship("account_id", "stg_raw_accounts"),
        Relationship("subscription_id", "stg_raw_subscriptions"),
    ],
    "stg_raw_exchange_rates": [
        *_not_null_checks("rate_date", "currency"),
        UniqueCombination("rate_date", "currency"),
        AcceptedRange("rate_to_usd"),
    ],
}

SILVER_RECORD_CHECKS: Suite = {
    "int_account": _primary_key_checks("account_id"),
    "int_subscription_priced": [
        *_primary_key_checks("subscription_id"),
        *_not_null_checks("account_id", "mrr_amount", "is_active"),
        AcceptedRange("mrr_amount"),
        Relationship("account_id", "int_account"),
    ],
    "int_invoice_usd": [
        *_primary_key_checks("invoice_id"),
        AcceptedValues("is_missing_fx_rate", [False]),
        AcceptedRange("amount_usd"),
        Relationship("account_id", "int_account"),
        Relationship("subscription_id", "int_subscription_priced"),
    ],
}

SILVER_MONTHLY_CHECKS: Suite = {
    "int_date_spine": [*_primary_key_checks("month_start"), NotNull("month_end")],
    "int_account_months": [
        *_not_null_checks("account_id", "month_start"),
        _ACCOUNT_MONTH_GRAIN,
    ],
    "int_account_monthly_mrr": [
        *_not_null_checks("account_id", "month_start", "month_end"),
        AcceptedRange("total_mrr", inclusive=True),
        _ACCOUNT_MONTH_GRAIN,
    ],
    "int_mrr_movement": [
        NotNull("mrr_movement_category"),
        AcceptedValues("mrr_movement_category", MOVEMENT_CATEGORIES),
        _ACCOUNT_MONTH_GRAIN,
    ],
}

VIEW_CHECKS: Suite = {**BRONZE_CHECKS, **SILVER_RECORD_CHECKS, **SILVER_MONTHLY_CHECKS}


def gold_checks(as_of: date) -> Suite:
    """Return the checks for the gold tables; ``as_of`` selects the month to reconcile."""
    return {
        "dim_account": _primary_key_checks("account_id"),
        "fct_subscription": _primary_key_checks("subscription_id"),
        "fct_invoice": _primary_key_checks("invoice_id"),
        "fct_account_monthly_mrr": [
            NotNull("account_id"),
            _ACCOUNT_MONTH_GRAIN,
            MovementConsistency(),
            Reconciliation(as_of),
        ],
    }


def single_table_checks(table_name: str, as_of: date) -> Suite:
    """Return the checks for a gold table built on its own, when the upstream suites do not run.

    Includes the table's gold checks plus the upstream checks that apply to its values.
    """
    table_checks = gold_checks(as_of)[table_name]
    if table_name == "dim_account":
        return {
            table_name: [
                *table_checks,
                AcceptedValues("account_status", ACCOUNT_STATUSES),
            ]
        }
    if table_name == "fct_subscription":
        return {
            table_name: [
                *table_checks,
                NotNull("mrr_amount"),
                AcceptedRange("mrr_amount"),
            ]
        }
    if table_name == "fct_invoice":
        return {table_name: [*table_checks, ConvertedToUsd()]}
    return {table_name: table_checks}
