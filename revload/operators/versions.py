"""Current versions of repeatedly delivered records.

Companies, subscriptions and tickets arrive again in later files with new
values. Each operator keeps, per key, the greatest row under a fixed order, as
one ``max(struct(...))`` aggregation: partial maxima are combined map-side,
so repeated deliveries of a hot key never gather in one task. Merging new
deliveries into a current table is the same aggregation over the union of
both, which makes re-applying a delivery a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPANY_EXPORT_DATE = r"export-(\d{4}-\d{2}-\d{2})\.csv"
SUBSCRIPTION_EXTRACT_DATE = r"extract-(\d{4}-\d{2}-\d{2})\.csv"
#: Of several rows of a subscription in one extract, the greatest by these columns counts.
SUBSCRIPTION_ORDER = ["status", "end_date", "monthly_amount", "start_date", "plan_name", "company_id"]

#: Of several rows of a ticket, the greatest by these columns counts.
TICKET_ORDER = ["landed_at", "source_file", "status", "resolution_time_hours", "telemetry_metadata"]


def latest_per_key(df: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (NULLs smallest), then by
    the remaining columns, so exact repeats collapse deterministically."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c != key]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                          *[F.col(c) for c in rest]))
    return df.groupBy(key).agg(best.alias("_best")).select(key, *[F.col(f"_best.{c}") for c in rest])


def dedup_support_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Latest landed version of each ticket (ties: greatest source file,
    status, hours, telemetry)."""
    cols = raw_tickets.columns
    return latest_per_key(raw_tickets, "ticket_id", TICKET_ORDER).select(*cols)


def company_export_date(source_file: str) -> Column:
    return F.to_date(F.regexp_extract(source_file, COMPANY_EXPORT_DATE, 1), "yyyy-MM-dd")


def subscription_extract_date(source_file: str) -> Column:
    return F.to_date(F.regexp_extract(source_file, SUBSCRIPTION_EXTRACT_DATE, 1), "yyyy-MM-dd")


def upsert_companies(current: DataFrame | None, exports: DataFrame) -> DataFrame:
    """Merge export rows into the current company table.

    Per company the row from the latest export date wins; within one export
    the greatest by name, industry, created_at. ``current`` carries
    ``last_source_file``, so its rows compete under the same order.
    """
    cols = ["company_id", "company_name", "created_at", "industry", "last_source_file"]
    incoming = exports.select(*cols[:-1], F.col("source_file").alias("last_source_file"))
    rows = incoming if current is None else current.select(*cols).unionByName(incoming)
    return latest_per_key(rows, "company_id",
                          [company_export_date("last_source_file"), "company_name", "industry",
                           "created_at"]).select(*cols)


def upsert_subscriptions(current: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """Merge extract rows into the current subscription table, keyed by id.

    Per id the latest extract date wins; within one extract the greatest by
    status, end_date, amount, start_date, plan and company.
    """
    cols = ["subscription_id", "company_id", "plan_name", "monthly_amount", "status",
            "start_date", "end_date", "last_source_file"]
    incoming = extracts.select(*cols[:-1], F.col("source_file").alias("last_source_file"))
    rows = incoming if current is None else current.select(*cols).unionByName(incoming)
    return latest_per_key(rows, "subscription_id",
                          [subscription_extract_date("last_source_file"), *SUBSCRIPTION_ORDER]).select(*cols)
