"""The revenue definition shared by gold tables, reports and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The statuses in which an order's total counts as revenue.
REVENUE_STATUSES = ("shipped", "delivered")


def is_revenue_status(status: str = "status") -> Column:
    """Check whether an order in this status counts as revenue."""
    return F.col(status).isin(*REVENUE_STATUSES)


def revenue(status: str = "status", amount: str = "total_cents") -> Column:
    """Return an order's amount in cents if it has a revenue status, otherwise 0."""
    return F.when(is_revenue_status(status), F.col(amount)).otherwise(
        F.lit(0).cast("bigint")
    )
