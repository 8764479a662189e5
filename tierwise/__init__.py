"""Recency, frequency and monetary (RFM) customer analytics on Apache Spark."""

from tierwise.plans.scoring import ScoringPlan
from tierwise.rules import Rules
from tierwise.sources.extracts import Extracts
from tierwise.sources.warehouse import Warehouse

__all__ = ["Extracts", "Rules", "ScoringPlan", "Warehouse"]
