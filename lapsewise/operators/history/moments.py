"""Variance, standard deviation, skewness and kurtosis, computed from power sums that are additive across periods.

Power sums about zero suffer catastrophic cancellation when values are large relative to their spread. To avoid
this, each period's values are bucketed, and Spark's numerically stable aggregates summarize the small offsets
within each bucket. Powers are then taken about an origin in the key's first period, which is part of the
history of all that key's probes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted
from lapsewise.operators.history.periods import accumulate_periods, assign_probe_periods
from lapsewise.operators.history.spec import DAY, KEY, Feature, History
from lapsewise.operators.skew import clear_partitioning
from lapsewise.sources.scratch import materialize

# In all templates, `#` is a placeholder for the column index and `{x}` for the column value.
_VALUE_BUCKET = "rint({x} / 4096) * 4096"
_BUCKET_OFFSET = f"({{x}} - {_VALUE_BUCKET})"
_BUCKET_AGGREGATES = {
    "n#": "count({x})",
    "low#": "min({x})",
    "high#": "max({x})",
    "mean#": f"avg({_BUCKET_OFFSET})",
    "c2_#": f"var_pop({_BUCKET_OFFSET})",
    "c3_#": f"coalesce(skewness({_BUCKET_OFFSET}) * pow(var_pop({_BUCKET_OFFSET}), 1.5), 0)",
    "c4_#": f"coalesce((kurtosis({_BUCKET_OFFSET}) + 3) * pow(var_pop({_BUCKET_OFFSET}), 2), 0)",
}
_ORIGIN_AGGREGATE = {
    "origin#": f"min(if(n# > 0, struct({DAY}, -n#, band# + mean# AS centre), NULL)).centre"
}

# `d#` is the offset of a bucket's mean from the origin.
_PERIOD_AGGREGATES = {
    "n#": "sum(n#)",
    "low#": "min(low#)",
    "high#": "max(high#)",
    "s1_#": "sum(n# * d#)",
    "s2_#": "sum(n# * (c2_# + d# * d#))",
    "s3_#": "sum(n# * (c3_# + d# * (3 * c2_# + d# * d#)))",
    "s4_#": "sum(n# * (c4_# + d# * (4 * c3_# + d# * (6 * c2_# + d# * d#))))",
}
_MERGE_FUNCTIONS = {
    **dict.fromkeys(_PERIOD_AGGREGATES, F.sum),
    "low#": F.min,
    "high#": F.max,
}

_MEAN_OFFSET = "(s1_# / n#)"
_M2 = f"greatest(s2_# / n# - pow({_MEAN_OFFSET}, 2), 0)"
_M3 = f"(s3_# / n# - 3 * {_MEAN_OFFSET} * s2_# / n# + 2 * pow({_MEAN_OFFSET}, 3))"
_M4 = f"(s4_# / n# - 4 * {_MEAN_OFFSET} * s3_# / n# + 6 * pow({_MEAN_OFFSET}, 2) * s2_# / n# - 3 * pow({_MEAN_OFFSET}, 4))"

FORMULAS = {
    "var": f"if(n# > 1, {_M2} * n# / (n# - 1), NULL)",
    "std": f"if(n# > 1, sqrt({_M2} * n# / (n# - 1)), NULL)",
    "skew": f"if(low# < high#, try_divide({_M3}, pow({_M2}, 1.5)), NULL)",
    "kurtosis": f"if(low# < high#, try_divide({_M4}, pow({_M2}, 2)) - 3, NULL)",
}


def running_moments(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute the features whose operation is in `FORMULAS` for each probe that has history."""
    columns = list(dict.fromkeys(feature.column for feature in features))

    def render(column: str, template: str) -> str:
        return template.replace("#", str(columns.index(column))).format(
            x=f"double({quoted(column)})"
        )

    def build_exprs(templates: Mapping[str, str]) -> list[Column]:
        return [
            F.expr(render(column, f"{sql} AS {name}"))
            for column in columns
            for name, sql in templates.items()
        ]

    buckets = (
        assign_probe_periods(history, probes)
        .groupBy(KEY, DAY, *build_exprs({"band#": _VALUE_BUCKET}))
        .agg(*build_exprs(_BUCKET_AGGREGATES))
    )
    buckets = materialize(buckets, "bands")
    origins = buckets.groupBy(KEY).agg(*build_exprs(_ORIGIN_AGGREGATE))
    periods = (
        clear_partitioning(buckets.join(clear_partitioning(origins), KEY))
        .select("*", *build_exprs({"d#": "band# - origin# + mean#"}))
        .groupBy(KEY, DAY)
        .agg(*build_exprs(_PERIOD_AGGREGATES))
    )
    merged = accumulate_periods(
        periods,
        probes,
        {
            render(c, name): merge
            for c in columns
            for name, merge in _MERGE_FUNCTIONS.items()
        },
    )
    return merged.select(
        KEY,
        DAY,
        *(
            F.expr(render(f.column, FORMULAS[f.operation])).alias(f.name)
            for f in features
        ),
    )
