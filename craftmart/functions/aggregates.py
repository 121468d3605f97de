"""The report's measures as named aggregate expressions.

Every measure is a built-in aggregate, so Spark aggregates partially before
the shuffle. The exact median is a ``percentile`` whose buffer is a map
from distinct value to frequency; completion times are small whole numbers
of days, so the buffer stays small however many orders a customer-month
holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from craftmart import schemas

# The four order statuses the report counts, spelled exactly as stored.
STATUSES = {
    "created": "count_order_created",
    "in progress": "count_order_in_progress",
    "delivery": "count_order_delivery",
    "done": "count_order_done",
}
DONE = "done"


def total_spend(price: str = "product_price") -> Column:
    """Sum of prices over all lines, any status."""
    return F.sum(price)


def order_count() -> Column:
    """Lines in the group."""
    return F.count(F.lit(1))


def average_price(total: str, count: str) -> Column:
    """``total / count`` rounded half up to cents, from the exact sum (a
    decimal ``avg`` would round to six places first and round twice).

    The total is narrowed to money first: a sum of sums has so many digits
    that the quotient would keep only six places."""
    exact = F.col(total).cast(schemas.MONEY) / F.col(count).cast("decimal(20,0)")
    return F.round(exact, 2).cast(schemas.AVG_PRICE)


def median_days(days: str = "completion_days") -> Column:
    """Exact interpolated median of non-NULL durations; NULL if there are none."""
    return F.median(F.col(days))


def median_days_rounded(median: str) -> Column:
    """The median rounded half up to one decimal."""
    return F.round(F.col(median), 1).cast(schemas.MEDIAN_DAYS)


def _count_where(cond: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("long")


def status_counts(status: str = "order_status", weight: str | None = None) -> list[Column]:
    """One exact-match count per status; 0, never NULL, when none matches.
    With ``weight``, rows are pre-counted groups and their weights are summed."""
    return [_count_where(F.col(status) == F.lit(value), weight).alias(name)
            for value, name in STATUSES.items()]


def not_done_count(status: str = "order_status", weight: str | None = None) -> Column:
    """Non-NULL statuses other than 'done'; odd spellings count, NULLs do not."""
    return _count_where(F.col(status) != F.lit(DONE), weight).alias("count_order_not_done")


def weighted_median_days(days: str, weight: str) -> Column:
    """The exact interpolated median of durations given as (value, count)
    pairs: the same result as the median over the expanded rows."""
    return F.percentile(F.col(days), F.lit(0.5), F.col(weight))
