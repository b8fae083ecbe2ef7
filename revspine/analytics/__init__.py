"""Recurring-revenue analytics: growth, retention, concentration and subscription lifecycle.

Most functions take ``steps``, the sparse account-month fact table from
:func:`revspine.models.monthly.mrr_steps`, which scales with the number of changes rather than
accounts times months. Unpartitioned windows run only on aggregates with at most one row per month.
"""
