"""revload: subscription revenue and support-load analytics on Spark.

The library turns a B2B vendor's company registry, billing subscriptions and
support tickets into bronze, silver and gold tables, builds a company-by-month
model of recurring revenue (MRR), support load and high-priority ticket spikes,
and reports which customers and industries cost most to support relative to
their revenue. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL built-ins, so Catalyst plans it and it scales with the cluster.
"""

__all__ = ["session", "schemas", "functions", "sources", "operators", "plans",
           "streaming", "models", "jobs"]
