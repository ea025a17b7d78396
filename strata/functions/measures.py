"""Repair rules for the sales measures.

Both rules read the *raw* amount, quantity and price, even where the output
column has the same name as an input, so they must be applied in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._col import ColumnOrName, as_col

AS_WRITTEN = "as_written"
CONSISTENT = "consistent"


def fill_null(c: ColumnOrName, value: int = 0) -> Column:
    return F.coalesce(as_col(c), F.lit(value))


def repair_sales(
    sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName, rule: str = AS_WRITTEN
) -> Column:
    """Recompute a missing, non-positive or inconsistent line amount as quantity x |price|.

    ``as_written`` tests the *price* against quantity x |price| (so a wrong amount
    on a one-unit line survives); ``consistent`` tests the amount itself, and only
    when the price is not zero, so a zero price never erases a valid amount.
    A condition that evaluates to NULL does not trigger the repair, and an amount
    beyond the int range becomes NULL.
    """
    s, q, p = as_col(sales), as_col(quantity), as_col(price)
    recomputed = q.cast("bigint") * F.abs(p.cast("bigint"))
    if rule == AS_WRITTEN:
        inconsistent = p != recomputed
    elif rule == CONSISTENT:
        inconsistent = (p != F.lit(0)) & (s != recomputed)
    else:
        raise ValueError(f"unknown sales rule {rule!r}")
    return F.when(s.isNull() | (s <= 0) | inconsistent, recomputed.try_cast("int")).otherwise(s)


def repair_price(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """A missing or non-positive price becomes raw sales / quantity, truncated toward zero.

    Quantity 0 or NULL gives NULL instead of a division error.
    """
    s, q, p = as_col(sales), as_col(quantity), as_col(price)
    q_nonzero = F.nullif(q, F.lit(0))
    # (s - s % q) is an exact multiple of q and % keeps the dividend's sign,
    # so the quotient is truncated toward zero like SQL integer division.
    truncated = ((s - s % q_nonzero) / q_nonzero).cast("int")
    return F.when(p.isNull() | (p <= 0), truncated).otherwise(p)
