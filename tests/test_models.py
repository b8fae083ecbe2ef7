"""Tests for the models' business rules, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from revspine.functions.money import monthly_amount, register_sql_functions, to_usd
from revspine.models import bronze
from tests.support import (
    make_billing,
    make_df,
    invoice,
    collect_sorted_rows,
    subscription,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


def get_monthly_values_by_account(
    spark, *subscriptions, as_of=date(2025, 3, 10), column="current_mrr"
) -> dict[str, list]:
    """Return each account's `column` values from the monthly MRR fact table, ordered by month."""
    fact_df = make_billing(spark, as_of, raw_subscriptions=subscriptions)[
        "fct_account_monthly_mrr"
    ]
    values_by_account = {}
    for account_id, _, value in collect_sorted_rows(
        fact_df, "account_id", "month_start", column
    ):
        values_by_account.setdefault(account_id, []).append(value)
    return values_by_account


def test_monthly_amount_prorates_annual_price_half_up_and_is_null_for_unknown_intervals(
    spark,
):
    plans = [
        ("annual", 2000),
        ("annual", -2000),
        ("annual", 1000),
        ("monthly", 7),
        ("weekly", 7),
        (None, 7),
    ]
    rows = [
        subscription(str(n), "A", price, JANUARY, plan_interval=interval)
        for n, (interval, price) in enumerate(plans)
    ]
    mrr_df = make_df(spark, "raw_subscriptions", rows).select(
        "subscription_id", monthly_amount()
    )
    expected = [
        Decimal("166.6666666667"),
        Decimal("-166.6666666667"),
        Decimal("83.3333333333"),
        7,
        None,
        None,
    ]
    assert [mrr for _, mrr in collect_sorted_rows(mrr_df)] == expected


def test_to_usd_ignores_exchange_rate_for_usd_amounts(spark):
    rows = [
        invoice("1", JANUARY),
        invoice("2", JANUARY, currency="EUR"),
        invoice("3", JANUARY, currency=None),
    ]
    invoices_df = make_df(spark, "raw_invoices", rows).withColumn(
        "rate_to_usd", F.when(F.isnotnull("currency"), 2)
    )
    assert collect_sorted_rows(invoices_df.select("invoice_id", to_usd())) == [
        ("1", 100),
        ("2", 200),
        ("3", None),
    ]


def test_money_functions_can_be_called_from_sql(spark):
    register_sql_functions(spark)
    result_df = spark.sql(
        "SELECT monthly_amount(2000, 'annual'), to_usd(10, 'EUR', 1.5), to_usd(10, 'USD', NULL)"
    )
    assert collect_sorted_rows(result_df) == [(Decimal("166.6666666667"), 15, 10)]


def test_bronze_applies_unicode_case_mapping_and_preserves_whitespace(spark):
    accounts = [
        {
            "account_id": " a ",
            "account_name": "Name",
            "country": " straße",
            "status": "ÄCTIVE ",
        }
    ]
    accounts_df = make_billing(spark, raw_accounts=accounts)["dim_account"]
    assert collect_sorted_rows(accounts_df) == [
        (" a ", "Name", " STRASSE", None, "äctive ")
    ]


def test_subscription_is_inactive_with_end_date_or_cancellation_but_active_with_future_start(
    spark,
):
    rows = [
        subscription("ends", "A", 1, JANUARY, "2099-01-01"),
        subscription("future", "A", 1, "2099-01-01"),
        subscription("notice", "A", 1, JANUARY, cancelled_at="2025-01-02 00:00:00"),
    ]
    fact_df = make_billing(spark, raw_subscriptions=rows)["fct_subscription"]
    assert collect_sorted_rows(fact_df, "subscription_id", "is_active") == [
        ("ends", False),
        ("future", True),
        ("notice", False),
    ]


def test_invoices_join_all_exchange_rates_on_exact_invoice_date(spark):
    rates = [
        ("eur", JANUARY, 2),
        ("EUR", MARCH, 3),
        ("EUR", MARCH, 4),
        ("USD", MARCH, 5),
        ("USD", MARCH, 5),
    ]
    billing = make_billing(
        spark,
        raw_exchange_rates=[
            dict(zip(("currency", "rate_date", "rate_to_usd"), rate)) for rate in rates
        ],
        raw_invoices=[
            *(
                invoice(f"{day:%m}", day, currency="Eur")
                for day in (JANUARY, FEBRUARY, MARCH)
            ),
            invoice("usd", MARCH),
        ],
    )
    assert collect_sorted_rows(
        billing["int_invoice_usd"], "invoice_id", "amount_usd", "is_missing_fx_rate"
    ) == [
        ("01", 200, False),
        ("02", None, True),
        ("03", 300, False),
        ("03", 400, False),
        ("usd", 100, False),
    ]


def test_date_spine_spans_earliest_start_of_any_row_through_current_month(spark):
    rows = [subscription(None, None, None, "2024-01-31", "2023-01-01")]
    spine_df = make_billing(spark, date(2024, 3, 1), raw_subscriptions=rows)[
        "int_date_spine"
    ]
    assert [end for _, end in collect_sorted_rows(spine_df)] == [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]


def test_monthly_models_are_empty_before_first_subscription_month(spark):
    billing = make_billing(
        spark, JANUARY, raw_subscriptions=[subscription("1", "A", 5, FEBRUARY)]
    )
    for model_name in (
        "int_date_spine",
        "int_account_months",
        "int_account_monthly_mrr",
        "int_mrr_movement",
    ):
        assert billing[model_name].count() == 0


def test_mrr_includes_only_subscriptions_in_effect_at_month_end(spark):
    assert get_monthly_values_by_account(
        spark,
        subscription("1", "ends on a last day", 5, "2025-01-31", "2025-02-28"),
        subscription("2", "ends on a first day", 5, JANUARY, MARCH),
        subscription("3", "within a month", 5, "2025-02-02", "2025-02-27"),
        subscription("4", "later this month", 5, "2025-03-31"),
        subscription("5", "next month", 5, "2025-04-01"),
        subscription(
            "6", "notice only", 5, JANUARY, cancelled_at="2025-01-05 00:00:00"
        ),
        subscription("7", "backwards", 5, MARCH, JANUARY),
        subscription("8", None, 5, JANUARY),
    ) == {
        "ends on a last day": [5, 0, 0],
        "ends on a first day": [5, 5, 0],
        "within a month": [0, 0, 0],
        "later this month": [0, 0, 5],
        "next month": [0, 0, 0],
        "notice only": [5, 5, 5],
        "backwards": [0, 0, 0],
        None: [0, 0, 0],
    }


def test_classifies_all_mrr_movement_categories(spark):
    mrr = [0, 10, 10, 30, 20, 0, 0, 5, -5, 5, 0, 7]
    rows = [
        subscription(
            str(n), "A", price, date(2024, n, 9), date(2024 + n // 12, n % 12 + 1, 9)
        )
        for n, price in enumerate(mrr, 1)
    ]
    assert get_monthly_values_by_account(
        spark, *rows, as_of=date(2024, 12, 1), column="mrr_movement_category"
    )["A"] == [
        *("no_activity", "new", "retained", "expansion", "contraction", "churned"),
        *(
            "no_activity",
            "reactivated",
            "no_activity",
            "no_activity",
            "churned",
            "reactivated",
        ),
    ]


def test_duplicate_rows_sum_mrr_but_count_as_one_subscription(spark):
    rows = [
        *[subscription("1", "A", 10, JANUARY, MARCH)] * 2,
        subscription("1", "A", 1, FEBRUARY),
        subscription("2", "A", 100, MARCH, plan_interval="weekly"),
        subscription(None, "A", 1000, MARCH),
    ]
    snapshot_df = make_billing(spark, MARCH, raw_subscriptions=rows)[
        "int_account_monthly_mrr"
    ]
    assert collect_sorted_rows(
        snapshot_df, "month_start", "total_mrr", "active_subscription_count"
    ) == [
        (JANUARY, 20, 1),
        (FEBRUARY, 21, 1),
        (MARCH, 1001, 2),
    ]


def test_applying_model_keeps_input_cached(spark):
    accounts_df = make_df(spark, "raw_accounts", [{"account_id": "cached"}]).cache()
    bronze.ACCOUNTS.over(accounts_df)
    assert accounts_df.storageLevel.useMemory
    accounts_df.unpersist()
