"""What the log of subscription changes says beside the billing extracts, and what support really costs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import month_of, to_date, utc_date, utc_instant, utc_month
from revload.functions.telemetry import parse_priority
from revload.operators.history import version_at
from revload.operators.revenue import monthly_mrr


def _nothing() -> Column:
    return F.lit(0).cast("decimal(10,2)")


def _is_cancel() -> Column:
    return F.lower(F.trim("event_type")) == "cancel"


def _amount() -> Column:
    return F.when(_is_cancel(), _nothing()).otherwise(F.coalesce("monthly_amount", _nothing()))


def plan_migrations(events: DataFrame) -> DataFrame:
    """Events and revenue per month, plan before and plan after; NULL is no plan, before the start and after a cancel.

    Each event is compared with the one before it in its subscription's log, which is short.
    """
    log = Window.partitionBy("subscription_id").orderBy("event_no")
    after = (events.dropDuplicates(["subscription_id", "event_no"])
             .select("subscription_id", "event_no", utc_month("occurred_at").alias("metric_month"),
                     F.when(~_is_cancel(), F.col("plan_name")).alias("to_plan"), _amount().alias("after")))
    moves = after.select("*", F.lag("to_plan").over(log).alias("from_plan"), F.coalesce(F.lag("after").over(log), _nothing()).alias("before"))
    money = lambda c: F.sum(c).cast("decimal(38,2)")
    return (moves.groupBy("metric_month", "from_plan", "to_plan")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("subscription_id").alias("subscriptions"),
                 money("before").alias("mrr_before"), money("after").alias("mrr_after"), money(F.col("after") - F.col("before")).alias("mrr_change")))


def reconcile_billing(subscriptions: DataFrame, events: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Subscriptions that are billed another amount on ``as_of`` than their log says, with the likeliest reason.

    ``subscriptions`` has one row per subscription; of the log, events up to the end of the day count.
    """
    day = to_date(as_of)
    last = (events.where(F.col("occurred_at") < utc_instant(day + _dt.timedelta(days=1)))
            .groupBy("subscription_id").agg(F.max(F.struct("event_no", "occurred_at", F.col("company_id").alias("logged_company"),
                                                           _is_cancel().alias("cancelled"), _amount().alias("logged"))).alias("last"))
            .select("subscription_id", "last.*"))
    runs = (F.col("start_date") <= F.lit(day)) & (F.col("end_date").isNull() | (F.col("end_date") > F.lit(day)))
    billing = subscriptions.select("subscription_id", "company_id", F.coalesce(runs, F.lit(False)).alias("runs"),
                                   F.when(runs, F.col("monthly_amount")).alias("billed"))
    reason = (F.when(F.col("event_no").isNull(), "not_logged").when(F.col("cancelled"), "cancelled")
              .when(~F.coalesce("runs", F.lit(False)), "not_billed").otherwise("wrong_amount"))
    return (billing.join(last, "subscription_id", "full_outer")
            .select("subscription_id", F.coalesce("company_id", "logged_company").alias("company_id"),
                    F.coalesce("billed", _nothing()).alias("billed"), F.coalesce("logged", _nothing()).alias("logged"),
                    reason.alias("reason"), F.col("occurred_at").alias("logged_since"))
            .where("billed <> logged")
            .select("subscription_id", "company_id", "billed", "logged", (F.col("logged") - F.col("billed")).cast("decimal(11,2)").alias("difference"),
                    "reason", "logged_since"))


def account_profitability(companies: DataFrame, subscriptions: DataFrame, tickets: DataFrame, rates: DataFrame,
                          as_of: _dt.date | str, months: int = 12) -> DataFrame:
    """Revenue, support cost and what is left, per company and (with a NULL ``company_id``) per industry.

    The period is the ``as_of`` month and those before it. A ticket costs what its company's rate for its
    priority was on the day it was created; without one it costs nothing and is counted. Tickets
    are summed per company, priority and day before they meet the rates.
    """
    last = month_of(F.lit(to_date(as_of)))
    in_period = lambda month: (month > F.add_months(last, -months)) & (month <= last)
    said = F.lower(F.trim(parse_priority("telemetry_metadata")))
    priority = F.when(said == "medium", "Medium").when(said == "low", "Low").otherwise("High")
    daily = (tickets.where(in_period(utc_month("created_at")))
             .groupBy("company_id", priority.alias("priority"), utc_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("tickets"), F.coalesce(F.sum("resolution_time_hours"), F.lit(0)).alias("hours")))
    prices = rates.groupBy("company_id", "priority").agg(
        F.sort_array(F.collect_set(F.struct("valid_from", "cost_per_ticket", "cost_per_hour"))).alias("prices"))
    rate = F.when(F.col("prices")[0]["valid_from"] <= F.col("day"), version_at(F.col("day"), F.col("prices")))
    cost = F.col("tickets") * rate["cost_per_ticket"] + F.col("hours").cast("decimal(20,2)") * rate["cost_per_hour"]
    support = (daily.join(prices, ["company_id", "priority"], "left")
               .select("company_id", "tickets", cost.alias("cost"), F.when(rate.isNull(), F.col("tickets")).alias("uncosted"))
               .groupBy("company_id").agg(F.sum("tickets").alias("tickets"), F.sum("uncosted").alias("uncosted_tickets"),
                                          F.sum("cost").cast("decimal(38,4)").alias("support_cost")))
    revenue = monthly_mrr(subscriptions, as_of).where(in_period(F.col("metric_month"))).groupBy("company_id").agg(F.sum("mrr").alias("mrr"))
    whole = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    accounts = (companies.select("company_id", "industry").join(revenue, "company_id", "left").join(support, "company_id", "left")
                .select("industry", "company_id", whole("mrr", "decimal(38,2)"), whole("tickets", "bigint"), whole("uncosted_tickets", "bigint"),
                        whole("support_cost", "decimal(38,4)")))
    sums = ["mrr", "tickets", "uncosted_tickets", "support_cost"]
    # Each company counts for itself and for its industry.
    counted = accounts.select("industry", F.explode(F.array("company_id", F.lit(None))).alias("company_id"), *sums)
    totals = counted.groupBy("industry", "company_id").agg(*[F.sum(c).cast(accounts.schema[c].dataType).alias(c) for c in sums])
    money = F.col("mrr").cast("decimal(30,2)")
    return totals.select(
        "industry", "company_id", *sums, (money - F.col("support_cost").cast("decimal(32,4)")).cast("decimal(38,4)").alias("margin"),
        F.when(F.col("mrr") != 0, F.col("support_cost").cast("double") / F.col("mrr").cast("double")).alias("cost_per_mrr"),
        (F.col("support_cost") > money * F.lit("0.30").cast("decimal(3,2)")).alias("is_toxic"))
