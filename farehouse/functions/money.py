"""Monetary aggregations that are independent of row order.

Amounts are doubles. A naive sum over billions of rows accumulates whole cents of floating-point
error that varies between runs, so identical tables would fail to reconcile. Decimals avoid this
but are slow and cannot represent NaN. Instead, each amount is split into whole cents, which
doubles sum exactly up to 2**53, and a remainder. The remainder is zero for typical amounts and
captures fractional cents, very large amounts and non-finite values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _finite_sql(amount_col: str) -> str:
    return f"CASE WHEN abs(`{amount_col}`) < double('infinity') THEN `{amount_col}` END"


def _money_sum_sql(amount_sql: str) -> str:
    cents_sql = f"IF(abs({amount_sql}) < 1e13D, rint({amount_sql} * 100), 0D)"
    return f"sum({cents_sql}) / 100 + sum({amount_sql} - {cents_sql} / 100)"


def finite_or_null(amount_col: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(_finite_sql(amount_col))


def is_finite(amount_col: str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return expr(f"abs(`{amount_col}`) < double('infinity')")


def money_sum(amount_col: str) -> Column:
    """Sum amounts, with exact results for whole cents. NaN and nulls behave as in `sum`."""
    return expr(_money_sum_sql(f"`{amount_col}`"))


def revenue(amount_col: str = "total_amount") -> Column:
    """Sum finite amounts, including negatives, and round to cents. Return 0 if there are none."""
    return expr(f"round(coalesce({_money_sum_sql(_finite_sql(amount_col))}, 0), 2)")


def finite_sum(amount_col: str) -> Column:
    """Sum finite amounts without rounding, as a partial aggregate that `revenue` can combine."""
    return expr(_money_sum_sql(_finite_sql(amount_col)))
