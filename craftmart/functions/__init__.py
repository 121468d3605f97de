"""Column functions: scalar helpers and the report's aggregate measures."""

from craftmart.functions.aggregates import (STATUSES, average_price, median_days,
                                            median_days_rounded, not_done_count,
                                            order_count, status_counts, total_spend,
                                            weighted_median_days)
from craftmart.functions.scalar import (PLATFORM_RATE, birthday_timestamp, completion_days,
                                        latest_stamp, ntz, platform_fee, report_period)

__all__ = ["PLATFORM_RATE", "STATUSES", "average_price", "birthday_timestamp",
           "completion_days", "latest_stamp", "median_days", "median_days_rounded",
           "not_done_count", "ntz", "order_count", "platform_fee", "report_period",
           "status_counts", "total_spend", "weighted_median_days"]
