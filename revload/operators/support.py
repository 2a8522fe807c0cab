"""Support load: ticket counts, resolution hours and high-priority counts per
company and month, and the month-over-month change of high-priority tickets.

All ticket aggregates group on (company, month) with partial aggregation, so
a hot company that files a large share of all tickets is combined map-side
and shuffles at most one row per (task, month).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import utc_instant, utc_month
from revload.functions.telemetry import is_high, parse_priority, parse_telemetry
from revload.operators.joins import join_spread
from revload.operators.timeline import bounds_scalars, month_sequence

LOAD_TYPE = "decimal(23,2)"


def ticket_facts(raw_tickets: DataFrame, null_is_high: bool = True) -> DataFrame:
    """Per ticket row: company, UTC ticket month, is_high and hours.

    Accepts raw tickets (telemetry parsed here) or silver tickets (their
    ``priority`` column is used).

    ``null_is_high=False`` stops a missing priority from counting as high.
    """
    if "priority" in raw_tickets.columns:
        priority = F.col("priority")
    else:
        priority = parse_priority("telemetry_metadata")
    high = is_high(priority)
    if not null_is_high:
        high = F.when(priority.isNull(), F.lit(0)).otherwise(high)
    return raw_tickets.select(
        "company_id", utc_month("created_at").alias("ticket_month"),
        high.alias("is_high"), "resolution_time_hours")


def support_load_score(raw_tickets: DataFrame, null_is_high: bool = True) -> DataFrame:
    """Per (company_id, ticket_month), NULL being a value of either:
    ``priority_tickets`` (sum of is_high) and ``support_load_score``
    (rows plus hours, NULL hours as 0; open tickets count, negatives subtract).
    """
    return (ticket_facts(raw_tickets, null_is_high)
            .groupBy("company_id", "ticket_month")
            .agg(F.sum("is_high").cast("bigint").alias("priority_tickets"),
                 (F.count(F.lit(1)) + F.sum(F.coalesce(F.col("resolution_time_hours"),
                                                      F.lit(0).cast("decimal(10,2)"))))
                 .cast(LOAD_TYPE).alias("support_load_score")))


def attach_support_metrics(companies: DataFrame, support: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Every company and calendar month with that month's support metrics,
    NULL where the company filed no tickets that month.

    Support rows of unregistered or NULL companies and of months outside the
    calendar match no grid row. Like the dense table, the grid is generated
    after a per-company join, so it is never shuffled.
    """
    lists = months_by_company(support, "ticket_month", ["priority_tickets", "support_load_score"],
                              lo, hi, "_support")
    return (companies.select("company_id", "company_name", "industry")
            .join(lists, "company_id", "left")
            .select("company_id", "company_name", "industry",
                    F.posexplode(month_sequence(lo, hi)).alias("_at", "metric_month"), "_support")
            .withColumn("_support", F.get("_support", F.col("_at")))
            .select("company_id", "company_name", "industry", "metric_month",
                    "_support.priority_tickets", "_support.support_load_score"))


def months_by_company(monthly: DataFrame, month_col: str, value_cols: list[str],
                      lo: Column, hi: Column, name: str) -> DataFrame:
    """One row per company: its months' values, listed by their place in the calendar.

    ``monthly`` is already one row per (company, month), so each list holds at
    most one entry per calendar month (months outside ``lo..hi`` are dropped):
    its size is bounded by the calendar, never by the company's row count.
    Months without values are NULL; the list ends with the last month that has any.
    """
    number = lambda month: F.year(month) * 12 + F.month(month)
    found = F.sort_array(F.collect_list(F.struct(
        (number(month_col) - number(lo)).alias("at"), F.struct(*value_cols).alias("values"))))
    empty = lambda entry, months: F.array_repeat(F.when(F.lit(False), entry["values"]), months)
    with_gap_before = lambda entry, i: F.concat(
        empty(entry, entry["at"] - F.coalesce(F.get("_found", i - 1)["at"], F.lit(-1)) - 1), F.array(entry["values"]))
    return (monthly.where(F.col("company_id").isNotNull()
                          & (F.col(month_col) >= lo) & (F.col(month_col) <= hi))
            .groupBy("company_id").agg(found.alias("_found"))
            .select("company_id", F.flatten(F.transform("_found", with_gap_before)).alias(name)))


def dense_company_months(companies: DataFrame, mrr: DataFrame, support: DataFrame,
                         lo: Column, hi: Column) -> DataFrame:
    """The zero-filled company-month table with ``prev_priority_tickets``.

    MRR and support aggregates are folded into per-company lists of months and
    joined to the companies on ``company_id`` alone, then each company row
    generates its calendar months and takes each month's values from their
    place in the lists. The join moves one row per company; the dense grid, the
    largest set in the model, is generated after it and never shuffled. The
    previous month's count stands one place before (NULL in the first calendar
    month, 0 when the company had no tickets that month).
    """
    mrr_lists = months_by_company(mrr, "metric_month", ["mrr"], lo, hi, "_mrr")
    support_lists = months_by_company(support, "ticket_month",
                                      ["priority_tickets", "support_load_score"], lo, hi, "_support")
    at = F.col("_at")
    cur, prev = F.get("_support", at), F.get("_support", at - 1)
    return (companies.select("company_id", "company_name", "industry")
            .join(mrr_lists, "company_id", "left")
            .join(support_lists, "company_id", "left")
            .select("company_id", "company_name", "industry",
                    F.posexplode(month_sequence(lo, hi)).alias("_at", "metric_month"),
                    "_mrr", "_support")
            .select("company_id", "company_name", "industry", "metric_month",
                    F.coalesce(F.get("_mrr", at).getField("mrr"), F.lit(0))
                    .cast("decimal(20,2)").alias("mrr"),
                    F.coalesce(cur.getField("priority_tickets"), F.lit(0)).cast("bigint")
                    .alias("priority_tickets"),
                    F.coalesce(cur.getField("support_load_score"), F.lit(0)).cast(LOAD_TYPE)
                    .alias("support_load_score"),
                    F.when(at == 0, F.lit(None).cast("bigint"))
                    .otherwise(F.coalesce(prev.getField("priority_tickets"), F.lit(0)).cast("bigint"))
                    .alias("prev_priority_tickets")))


def mom_pct(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100 as a double; 0 when prev is 0 or NULL."""
    return (F.when(prev.isNull() | (prev == 0), F.lit(0.0))
            .otherwise((cur - prev) / prev * F.lit(100)).cast("double"))


def high_priority_mom_change(with_prev: DataFrame) -> DataFrame:
    """Adds ``high_priority_mom_pct_spike`` to rows carrying both counts."""
    return with_prev.withColumn(
        "high_priority_mom_pct_spike",
        mom_pct(F.col("priority_tickets"), F.col("prev_priority_tickets")))


def spike_flag(pct: Column, cur: Column, prev: Column, flag_zero_baseline: bool = False) -> Column:
    """Strictly over 200 percent; optionally also any rise from a zero month."""
    flag = pct > F.lit(200)
    if flag_zero_baseline:
        flag = flag | (prev.isNotNull() & (prev == 0) & (cur > 0))
    return flag


def high_priority_spike_flag(changes: DataFrame, drop_declines: bool = True,
                             flag_zero_baseline: bool = False) -> DataFrame:
    """Adds the spike flag; then, by default, removes months whose count fell.

    Removal happens after the change is computed, so the previous month is
    always the previous calendar month.
    """
    out = changes.withColumn(
        "high_priority_mom_spike_flag",
        spike_flag(F.col("high_priority_mom_pct_spike"), F.col("priority_tickets"),
                   F.col("prev_priority_tickets"), flag_zero_baseline))
    if drop_declines:
        out = out.where(F.col("high_priority_mom_pct_spike") >= 0)
    return out


def priority_mix_by_month(raw_tickets: DataFrame) -> DataFrame:
    """Tickets per UTC month and priority exactly as parsed, with month share.

    The share's denominator is a window over the small (month, priority)
    aggregate, not a second pass over the tickets.
    """
    priority = parse_priority("telemetry_metadata")
    counts = (raw_tickets.where(F.col("created_at").isNotNull())
              .groupBy(utc_month("created_at").alias("ticket_month"), priority.alias("priority"))
              .agg(F.count(F.lit(1)).alias("tickets")))
    total = F.sum("tickets").over(Window.partitionBy("ticket_month"))
    return counts.select("ticket_month", "priority", "tickets",
                         (F.col("tickets") / total).cast("double").alias("share"))


def telemetry_breakdown(raw_tickets: DataFrame) -> DataFrame:
    """Tickets and high-priority tickets per UTC month, browser and os."""
    t = parse_telemetry("telemetry_metadata")
    return (raw_tickets.where(F.col("created_at").isNotNull())
            .groupBy(utc_month("created_at").alias("ticket_month"),
                     t.getField("browser").alias("browser"), t.getField("os").alias("os"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.sum(is_high(t.getField("priority"))).cast("bigint").alias("high_tickets")))


def late_arriving_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Per creation month: rows, rows landing in a later UTC month, the
    largest delay in whole days, and the late share."""
    delay_days = F.floor((F.unix_micros("landed_at") - F.unix_micros("created_at"))
                         / F.lit(86_400_000_000)).cast("bigint")
    late = utc_month("landed_at") > utc_month("created_at")
    return (raw_tickets.where(F.col("created_at").isNotNull())
            .groupBy(utc_month("created_at").alias("ticket_month"))
            .agg(F.count(F.lit(1)).alias("ticket_rows"),
                 F.count_if(late).alias("late_rows"),
                 F.max(delay_days).alias("max_delay_days"))
            .withColumn("late_share", (F.col("late_rows") / F.col("ticket_rows")).cast("double")))


def resolution_hours_by_industry(raw_tickets: DataFrame, companies: DataFrame) -> DataFrame:
    """Solved tickets and their hours per industry and UTC month, over
    registered companies only.

    Tickets are first reduced per (company, month), so only that small
    aggregate meets the company dimension; the average is the exact decimal
    sum over the count of non-NULL hours.
    """
    solved = raw_tickets.where((F.col("status") == "solved") & F.col("created_at").isNotNull())
    per_company = (solved.groupBy("company_id", utc_month("created_at").alias("ticket_month"))
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.sum("resolution_time_hours").alias("_hours"),
                        F.count("resolution_time_hours").alias("_with_hours")))
    return (per_company.join(companies.select("company_id", "industry"), "company_id")
            .groupBy("industry", "ticket_month")
            .agg(F.sum("_rows").alias("solved_tickets"),
                 F.sum("_hours").cast("decimal(38,2)").alias("hours_total"),
                 F.sum("_with_hours").alias("_n"))
            .select("industry", "ticket_month", "solved_tickets", "hours_total",
                    F.when(F.col("_n") > 0, F.col("hours_total").cast("double") / F.col("_n"))
                    .alias("hours_avg")))


def orphan_tickets(raw_tickets: DataFrame, raw_companies: DataFrame) -> DataFrame:
    """Support load lost to tickets of unregistered or NULL companies.

    Tickets are aggregated per company first (map-side combined), so the
    anti-join against the registry moves one row per company, not every
    ticket of a hot company.
    """
    registered = raw_companies.select("company_id").where(F.col("company_id").isNotNull())
    per_company = (raw_tickets.groupBy("company_id")
                   .agg(F.count(F.lit(1)).alias("ticket_rows"),
                        F.sum("resolution_time_hours").alias("_hours"),
                        F.min("created_at").alias("first_created"),
                        F.max("created_at").alias("last_created")))
    return (per_company.join(registered, "company_id", "left_anti")
            .select("company_id", "ticket_rows",
                    (F.col("ticket_rows") + F.coalesce("_hours", F.lit(0)))
                    .cast("decimal(38,2)").alias("support_load"),
                    "first_created", "last_created"))


def off_calendar_tickets(raw_tickets: DataFrame, companies: DataFrame, bounds: DataFrame) -> DataFrame:
    """Ticket rows no gold row can hold, with the first applicable reason.

    Only the company ids the registry lacks matter, so they are found at
    company level first (distinct ticket companies minus the registry) and
    that set, not the registry, meets the ticket rows. Where it is too large
    to broadcast, each company's tickets are dealt over several tasks.
    """
    lo, hi = bounds_scalars(bounds)
    unknown = (raw_tickets.where(F.col("company_id").isNotNull()).select("company_id").distinct()
               .join(companies.select("company_id"), "company_id", "left_anti")
               .withColumn("_unknown", F.lit(True)))
    month = utc_month("created_at")
    reason = (F.when(F.col("company_id").isNull() | F.col("_unknown"), F.lit("unknown_company"))
              .when(F.col("created_at").isNull(), F.lit("no_created_at"))
              .when(lo.isNull() | (month < lo) | (month > hi), F.lit("outside_calendar")))
    return (join_spread(raw_tickets, unknown, "company_id", ["ticket_id", "created_at"])
            .select("ticket_id", "company_id", "created_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def rolling_support_load(dense: DataFrame, months: int = 3) -> DataFrame:
    """Trailing ``months``-month sums of load and high-priority tickets.

    The dense grid holds one row per calendar month, so a frame of the
    current and previous ``months - 1`` rows is exactly that many months.
    Each window partition is one company's months.
    """
    w = (Window.partitionBy("company_id").orderBy("metric_month")
         .rowsBetween(-(months - 1), Window.currentRow))
    return dense.select(
        "company_id", "metric_month",
        F.sum("support_load_score").over(w).cast("decimal(38,2)").alias("load_3m"),
        F.sum("priority_tickets").over(w).cast("bigint").alias("priority_3m"))


def open_ticket_backlog(latest_versions: DataFrame) -> DataFrame:
    """Open tickets per company from one current version per ticket."""
    priority = parse_priority("telemetry_metadata")
    open_rows = latest_versions.where(F.lower(F.trim("status")) == "open")
    return (open_rows.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("open_tickets"),
                 F.sum(is_high(priority)).cast("bigint").alias("open_high"),
                 F.min("created_at").alias("oldest_open_created")))


def landed_before(raw_tickets: DataFrame, as_of: _dt.date) -> DataFrame:
    """Rows that had landed by the end of the ``as_of`` day (UTC)."""
    cutoff = utc_instant(as_of + _dt.timedelta(days=1))
    return raw_tickets.where(F.col("landed_at") < cutoff)
