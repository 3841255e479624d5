"""Reporting tables for a building contractor's accounts and field operations, on Apache Spark."""

from tallybeam.session import build_session
from tallybeam.settings import CostRateRules, RevenueRules, Settings

__all__ = ["CostRateRules", "RevenueRules", "Settings", "build_session"]
