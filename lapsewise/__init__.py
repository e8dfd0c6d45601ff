"""Subscription sessions, point-in-time features, churn and survival models on Apache Spark."""

from lapsewise.rules import StudyRules, TransactionColumns

__all__ = ["StudyRules", "TransactionColumns"]
__version__ = "0.1.0"
