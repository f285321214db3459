"""Recurring-revenue analytics on Spark.

From accounts, products, subscriptions and effective-dated subscription lines,
arrcraft computes annual recurring revenue (ARR) at each month-end, explains
each account's change as new, expansion, contraction, churn or reactivation,
answers metric questions without summing balances across time, measures the
effect of a definition change, and reports on data quality and reconciliation.
Everything is a DataFrame transformation that Spark plans and distributes.
"""

from arrcraft.config import DEFAULT_CONFIG, ArrConfig

__all__ = ["ArrConfig", "DEFAULT_CONFIG"]
