"""Enumerated values used by the billing system, after case normalization."""

BASE_CURRENCY = "USD"

ACCOUNT_STATUSES = ("active", "cancelled", "trial")
INVOICE_STATUSES = ("paid", "pending", "failed")
PLAN_INTERVALS = ("monthly", "annual")

# Plan tiers, lowest first.
PLAN_NAMES = ("starter", "pro", "enterprise")

# Categories of month-over-month MRR movement; "retained" and "no_activity" leave MRR unchanged.
MRR_CHANGE_CATEGORIES = ("new", "expansion", "contraction", "churned", "reactivated")
MOVEMENT_CATEGORIES = (*MRR_CHANGE_CATEGORIES, "retained", "no_activity")
