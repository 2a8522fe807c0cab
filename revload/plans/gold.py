"""The gold Company x Month model.

Plan shape: tickets and subscription months are each reduced to one row per
(company_id, month) with partial aggregation, then to one short list of months per
company. The lists meet the company dimension on ``company_id`` alone, and only
then does each company row generate its calendar months (a ``Generate`` from
the calendar bounds, read as scalar subqueries). The dense grid, the largest
set in the model, is never shuffled, and the previous month's high-priority
count stands one place before in the list, so no window over the grid is needed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from revload.functions.dates import to_date
from revload.operators.revenue import monthly_mrr
from revload.operators.support import (dense_company_months, high_priority_mom_change,
                                       high_priority_spike_flag, support_load_score)
from revload.operators.timeline import bounds_scalars, calendar_bounds

GOLD_COLUMNS = ["company_id", "company_name", "industry", "metric_month", "mrr",
                "priority_tickets", "support_load_score", "high_priority_mom_pct_spike",
                "high_priority_mom_spike_flag"]


def dense_metrics(companies: DataFrame, subscriptions: DataFrame, raw_tickets: DataFrame,
                  as_of: _dt.date | str, null_is_high: bool = True,
                  statuses: Iterable[str] | None = None) -> DataFrame:
    """Zero-filled company-month rows with ``prev_priority_tickets`` and the
    month-over-month percent, before any flag or removal."""
    as_of = to_date(as_of)
    lo, hi = bounds_scalars(calendar_bounds(subscriptions, as_of))
    dense = dense_company_months(companies, monthly_mrr(subscriptions, as_of, statuses),
                                 support_load_score(raw_tickets, null_is_high=null_is_high), lo, hi)
    return high_priority_mom_change(dense)


def company_monthly_metrics(companies: DataFrame, subscriptions: DataFrame,
                            raw_tickets: DataFrame, as_of: _dt.date | str,
                            drop_declines: bool = True, flag_zero_baseline: bool = False,
                            null_is_high: bool = True, statuses: Iterable[str] | None = None,
                            keep_previous: bool = False) -> DataFrame:
    """The gold table.

    Defaults reproduce the long-standing pipeline: months whose high-priority
    count fell are removed and a rise from zero is not a spike. The documented
    model is ``drop_declines=False, flag_zero_baseline=True``: a dense grid
    where any rise from a zero month is flagged (percent stays 0).
    ``keep_previous`` also returns ``prev_priority_tickets``.
    """
    flagged = high_priority_spike_flag(
        dense_metrics(companies, subscriptions, raw_tickets, as_of, null_is_high, statuses),
        drop_declines=drop_declines, flag_zero_baseline=flag_zero_baseline)
    cols = GOLD_COLUMNS + (["prev_priority_tickets"] if keep_previous else [])
    return flagged.select(*cols)


def documented_company_monthly_metrics(companies: DataFrame, subscriptions: DataFrame,
                                       raw_tickets: DataFrame, as_of: _dt.date | str,
                                       **kwargs) -> DataFrame:
    """The dense, documented variant of the gold table."""
    return company_monthly_metrics(companies, subscriptions, raw_tickets, as_of,
                                   drop_declines=False, flag_zero_baseline=True, **kwargs)
