"""Return arithmetic as Spark column expressions.

All of these are built-in expressions, so they stay inside whole-stage
code generation. Undefined values (log of a total loss, division by zero)
become NULL rather than infinities or errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker stored as the raw log return when the vendor return is a total loss
# or one of the vendor's negative missing codes.
LOG_RETURN_SENTINEL = -99.999999


def safe_log_return(simple: Column) -> Column:
    """ln(1 + r) for r > -1, else NULL."""
    return F.when(simple > -1, F.log(simple + 1))


def raw_log_return(ret: Column) -> Column:
    """Vendor log return: NULL stays NULL, ln(1 + r) when r > -1, else the sentinel."""
    return F.when(ret.isNull(), F.lit(None).cast("double")).when(ret > -1, F.log(ret + 1)).otherwise(
        F.lit(LOG_RETURN_SENTINEL))


def total_return(ret: Column, dlret: Column) -> Column:
    """Daily return compounded with the delisting return.

    ret is usable when it is above -1, dlret when it is at least -1 (a total
    loss on delisting is real). Both usable: (1+ret)(1+dlret)-1; else whichever
    is usable; else NULL.
    """
    ret_ok = ret.isNotNull() & (ret > -1)
    dl_ok = dlret.isNotNull() & (dlret >= -1)
    return (F.when(ret_ok & dl_ok, (ret + 1) * (dlret + 1) - 1)
            .when(ret_ok, ret)
            .when(dl_ok, dlret))


def simple_from_log(log_ret: Column) -> Column:
    """exp(r) - 1."""
    return F.exp(log_ret) - 1


def price_ratio_returns(price: Column, prev_price: Column) -> tuple[Column, Column]:
    """Simple and log return between two prices; NULL when either is missing or not positive."""
    ok = price.isNotNull() & prev_price.isNotNull() & (price > 0) & (prev_price > 0)
    ratio = price / prev_price
    return F.when(ok, ratio - 1), F.when(ok, F.log(ratio))


def nan_to_null(c: Column) -> Column:
    """Spark keeps IEEE NaN; the tables here use NULL for undefined numbers."""
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
