"""Point-in-time features: aggregates over a key's rows dated strictly before an observation."""

from lapsewise.operators.history.join import attach_history, backfill, unroll_history
from lapsewise.operators.history.spec import (
    ByValue,
    Feature,
    History,
    Mergeable,
    Ordered,
    Quantile,
    features,
)

__all__ = [
    "ByValue",
    "Feature",
    "History",
    "Mergeable",
    "Ordered",
    "Quantile",
    "attach_history",
    "backfill",
    "features",
    "unroll_history",
]
