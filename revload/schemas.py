"""Fixed layouts and value domains of the vendor's data.

Input schemas are always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column layouts of the three landed CSV kinds, in file order.
COMPANY_COLUMNS = ["company_id", "company_name", "created_at", "industry"]
SUBSCRIPTION_COLUMNS = ["subscription_id", "company_id", "plan_name", "monthly_amount",
                        "status", "start_date", "end_date"]
TICKET_COLUMNS = ["ticket_id", "company_id", "created_at", "resolution_time_hours",
                  "status", "telemetry_metadata"]

# Field types per landed CSV kind: string, timestamp, date or decimal.
LANDING_LAYOUTS = {
    "companies": [("company_id", "string"), ("company_name", "string"),
                  ("created_at", "timestamp"), ("industry", "string")],
    "subscriptions": [("subscription_id", "string"), ("company_id", "string"),
                      ("plan_name", "string"), ("monthly_amount", "decimal"),
                      ("status", "string"), ("start_date", "date"), ("end_date", "date")],
    "tickets": [("ticket_id", "string"), ("company_id", "string"),
                ("created_at", "timestamp"), ("resolution_time_hours", "decimal"),
                ("status", "string"), ("telemetry_metadata", "string")],
}

MONEY = T.DecimalType(10, 2)

COMPANIES_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("industry", T.StringType()),
])
SUBSCRIPTIONS_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("company_id", T.StringType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("monthly_amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])
TICKETS_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("company_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("resolution_time_hours", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("telemetry_metadata", T.StringType()),
])

# The telemetry JSON fields that silver tickets flatten.
TELEMETRY_SCHEMA = "browser string, os string, priority string"

# Accepted values, compared exactly (case and spaces matter).
PRIORITIES = ["High", "Medium", "Low"]
SUBSCRIPTION_STATUSES = ["active", "cancelled"]
TICKET_STATUSES = ["solved", "open"]

# Layer schema names of the medallion tables.
BRONZE, SILVER, GOLD = "1_bronze", "2_silver", "3_gold"
