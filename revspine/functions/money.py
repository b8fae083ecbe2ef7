"""Exact money arithmetic.

Amounts stay decimal throughout: an account is "retained" only if its MRR is exactly last
month's, and floating-point error would misclassify it as an expansion or a contraction.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from revspine.functions.vocabulary import BASE_CURRENCY

AMOUNT = DecimalType(12, 6)
AMOUNT_TOTAL = DecimalType(22, 6)
ACCOUNT_MRR = DecimalType(27, 10)
MRR_TOTAL = DecimalType(38, 10)
USD_TOTAL = DecimalType(35, 12)

# Spark reduces the scale when it adds or multiplies 38-digit decimals, so MRR totals
# are narrowed to this type before any further arithmetic.
MRR_OPERAND = DecimalType(32, 10)


def monthly_amount_sql(price: str, interval: str) -> str:
    """Return the SQL expression for :func:`monthly_amount`, for use in view definitions."""
    return (
        f"CAST(CASE {interval} WHEN 'monthly' THEN {price} WHEN 'annual' THEN {price} / 12.0 END"
        " AS DECIMAL(17, 10))"
    )


def monthly_amount(
    price: str = "plan_price", interval: str = "plan_interval"
) -> Column:
    """Return the monthly price to ten decimals, or null for an unknown interval so quality checks catch it."""
    return F.expr(monthly_amount_sql(price, interval))


def to_usd_sql(amount: str, currency: str, rate: str) -> str:
    """Return the SQL expression for :func:`to_usd`, for use in view definitions."""
    return f"IF({currency} = '{BASE_CURRENCY}', {amount}, {amount} * {rate})"


def to_usd(
    amount: str = "amount", currency: str = "currency", rate: str = "rate_to_usd"
) -> Column:
    """Convert an amount to USD. The caller must join the exchange rate; USD amounts ignore it."""
    return F.expr(to_usd_sql(amount, currency, rate))


def register_sql_functions(spark: SparkSession) -> None:
    """Register temporary SQL functions ``monthly_amount(price, interval)`` and ``to_usd(amount, currency, rate)``."""
    sql_type = AMOUNT.simpleString()
    functions = {
        f"monthly_amount(price {sql_type}, billed STRING)": monthly_amount_sql(
            "price", "billed"
        ),
        f"to_usd(amount {sql_type}, currency STRING, rate {sql_type})": to_usd_sql(
            "amount", "currency", "rate"
        ),
    }
    for signature, body in functions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def sum_or_zero(
    value: Column | str, data_type: DataType | str, where: Column | None = None
) -> Column:
    """Sum the non-null values that satisfy ``where``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    if where is not None:
        value = F.when(where, value)
    return coalesce_zero(F.sum(value), data_type)


def coalesce_zero(value: Column | str, data_type: DataType | str) -> Column:
    """Replace nulls in ``value`` with 0 and cast it to ``data_type``."""
    return F.coalesce(value, F.lit(0)).cast(data_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null where the denominator is 0 or null."""
    dividend, divisor = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
