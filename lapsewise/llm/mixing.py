"""Mix sources to target weights using whole copies, then Pareto order sampling (Rosén, 1997) for the remainder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_sort_key
from lapsewise.llm.rows import unused_column_name
from lapsewise.operators.frames import join_null_safe
from lapsewise.operators.ordering import (
    number_rows,
    sort_into_slices,
    with_preceding_totals,
)
from lapsewise.sources.scratch import materialize


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[cycle_index].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    A budget of `total_share` times the corpus size is split across sources by weight. Each source is capped at
    `max_repeats` times its own size, and the excess is redistributed by weight. Every document gets one guaranteed
    copy for each time its whole source fits into the target. One extra copy is sampled with an `inclusion`
    probability proportional to `priority`, capped at 1. Documents are ranked by random odds divided by inclusion
    odds, and the sample is cut off where its total size is closest to the target, so within half a document.

    Only sizes are shuffled, using range partitions that split skewed sources. This yields one cutoff per source, so
    texts are not shuffled as long as that table is small enough for Spark to broadcast.

    A null source is treated like any other. Sources without a positive weight get no copies, and if a source has
    several weights the maximum is used. Null or empty texts have size 0 and get only the whole copies, as do
    documents without a positive priority. Sampling is deterministic given the seed, `doc_id` and size, so rows that
    tie on these, such as duplicates, are included or excluded together. Empty input gives empty output.

    Args:
        weights: DataFrame with `source` and `weight` columns.
        size: integer document size. Defaults to the word count.
        priority: sampling priority. Defaults to the square root of the size, favouring full documents over fragments.

    Returns:
        `docs` with `size`, `source_size`, `target`, `inclusion`, `copies` and `taken` (copies times size), replacing
        any existing columns with those names.
    """
    if total_share < 0 or max_repeats <= 0:
        raise ValueError(
            "total_share must not be negative, and max_repeats must be positive"
        )
    unit_col = unused_column_name(docs, "unit")
    plan_col = unused_column_name(docs, "plan")
    sized = docs.withColumn(
        unit_col,
        F.greatest((word_count() if size is None else size).cast("long"), F.lit(0)),
    )
    priority = (
        F.sqrt(unit_col)
        if priority is None
        else F.nanvl(priority.cast("double"), F.lit(0.0))
    )
    uniform = (
        F.shiftrightunsigned(random_sort_key(seed, "doc_id", unit_col), 12) + 0.5
    ) / 2**52
    fields = {
        "size": F.col(unit_col),
        "priority": F.greatest(priority, F.lit(0.0)),
        "odds": uniform / (1 - uniform),
    }
    sized = sized.withColumn(
        unit_col,
        F.struct("source", *(value.alias(name) for name, value in fields.items())),
    )

    sampling_units = materialize(sized.select(f"{unit_col}.*"), "mix-sizes")
    plans = _with_rank_cutoffs(
        _with_priority_scale(
            _targets(sampling_units, weights, total_share, max_repeats), sampling_units
        ),
        sampling_units,
    )
    join_condition = F.col("source").eqNullSafe(F.col(plan_col)["source"])
    joined = sized.join(
        plans.select(F.struct("*").alias(plan_col)), join_condition, "left"
    )

    unit = F.col(unit_col)
    source_plan = F.col(plan_col)
    inclusion = _inclusion_probability(unit["priority"], source_plan["level"])
    is_sampled = F.coalesce(
        _rank(unit["odds"], inclusion) <= source_plan["cutoff"], F.lit(False)
    )
    copies = source_plan["whole_copies"] + is_sampled.cast("long")
    output_columns = {
        "size": unit["size"],
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "inclusion": inclusion,
        "copies": copies,
        "taken": copies * unit["size"],
    }
    return joined.withColumns(output_columns).drop(unit_col, plan_col)


def build_mixed_corpus(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated by the `copies` that `mix_sources` assigns with `options`."""
    row_col = unused_column_name(docs, "row")
    mixed = mix_sources(docs.withColumn(row_col, F.struct("*")), weights, **options)
    return mixed.select(F.inline(F.array_repeat(row_col, F.col("copies").cast("int"))))


def _inclusion_probability(priority: Column, scale: Column) -> Column:
    return F.least(priority * F.coalesce(scale, F.lit(0.0)), F.lit(1.0))


def _rank(random_odds: Column, inclusion: Column) -> Column:
    """Return the Pareto sampling rank: 0 if the inclusion probability is 1, and null if it is 0."""
    return F.try_divide(random_odds * (1 - inclusion), inclusion)


def _solve_water_filling(buckets: DataFrame, group_col: str) -> DataFrame:
    """For each group, find the `level` at which min(`capacity`, level * `width`) sums to the group's `volume`.

    Buckets saturate in order of capacity / width. Assuming that only the first k are saturated underestimates the
    level for every k except the correct one, so the solution is the maximum over k and needs no iteration.
    """
    sorted_buckets = sort_into_slices(
        buckets.filter("width > 0"), [group_col, F.expr("-capacity / width")]
    )
    running_totals = with_preceding_totals(
        sorted_buckets,
        [group_col],
        {"later_width": "width", "later_capacity": "capacity"},
    )
    totals = sorted_buckets.groupBy(group_col).agg(
        F.sum("capacity").alias("total_capacity")
    )
    level_expr = "(volume - (total_capacity - later_capacity - capacity)) / (later_width + width)"
    return (
        join_null_safe(running_totals, totals, [group_col])
        .groupBy(group_col)
        .agg(F.expr(f"max({level_expr}) AS level"))
    )


def _targets(
    sampling_units: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_repeats: float,
) -> DataFrame:
    """Compute each source's size, target size, number of whole copies and the `remainder` to fill by sampling."""
    budget = total_share * (sampling_units.agg(F.sum("size")).first()[0] or 0)
    source_sizes = sampling_units.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("width")
    )
    buckets = join_null_safe(
        source_sizes, source_weights, ["source"], "left"
    ).withColumns(
        {
            "corpus": F.lit(0),
            "capacity": F.col("source_size") * float(max_repeats),
            "volume": F.lit(float(budget)),
        }
    )
    buckets = materialize(buckets, "mix-sources")
    level = (
        _solve_water_filling(buckets, "corpus").agg(F.max("level")).first()[0] or 0.0
    )
    target = F.least("capacity", F.greatest("width", F.lit(0.0)) * level)
    whole_copies = F.floor(target / F.greatest("source_size", F.lit(1)))
    return buckets.select(
        "source",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * F.col("source_size")).alias("remainder"),
    )


def _with_priority_scale(plans: DataFrame, sampling_units: DataFrame) -> DataFrame:
    """Add `level`, which scales priorities to inclusion probabilities so the expected sample size is the remainder."""
    size_by_priority = sampling_units.groupBy("source", "priority").agg(
        F.sum("size").alias("capacity")
    )
    buckets = join_null_safe(size_by_priority, plans, ["source"]).selectExpr(
        "source", "capacity", "priority * capacity AS width", "remainder AS volume"
    )
    return materialize(
        join_null_safe(
            plans, _solve_water_filling(buckets, "source"), ["source"], "left"
        ),
        "mix-levels",
    )


def _with_rank_cutoffs(plans: DataFrame, sampling_units: DataFrame) -> DataFrame:
    """Add `cutoff`, the last rank whose documents bring the sample size closer to the remainder."""
    rank = _rank(
        F.col("odds"), _inclusion_probability(F.col("priority"), F.col("level"))
    ).alias("rank")
    ranked = join_null_safe(
        sampling_units, plans.filter("remainder > 0"), ["source"]
    ).select("source", "remainder", "size", rank)
    size_by_rank = (
        ranked.dropna(subset="rank")
        .groupBy("source", "remainder", "rank")
        .agg(F.sum("size").alias("size"))
    )
    running_totals = with_preceding_totals(
        sort_into_slices(size_by_rank, ["source", "rank"]),
        ["source"],
        {"size_before": "size"},
    )
    cutoffs = (
        running_totals.filter("size_before + size / 2 <= remainder")
        .groupBy("source")
        .agg(F.max("rank").alias("cutoff"))
    )
    return materialize(join_null_safe(plans, cutoffs, ["source"], "left"), "mix-plans")
