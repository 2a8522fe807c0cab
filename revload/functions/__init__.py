"""Column expressions shared by the operators; all are Spark built-ins."""

from revload.functions.dates import (month_of, month_start_instant, utc_date,
                                     utc_instant, utc_month)
from revload.functions.telemetry import (is_high, parse_priority, parse_telemetry,
                                         strict_priority_problem)

__all__ = ["utc_date", "utc_month", "month_of", "month_start_instant", "utc_instant",
           "parse_telemetry", "parse_priority", "is_high", "strict_priority_problem"]
