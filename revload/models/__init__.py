"""Learned and statistical models over the company-month data (Spark ML)."""
