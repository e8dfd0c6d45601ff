"""Row numbers, running totals and exact quantiles over groups of any size.

A plain window sends each group through one task. Here the sorted table is cut into slices of similar
size, each slice is processed by itself, and one subtotal per slice carries over to the later ones.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted
from lapsewise.operators.frames import join_null_safe, with_sql_columns
from lapsewise.sources.scratch import checkpoint

SLICE_COLUMNS = ("_slice", "_place")

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_NUMBER_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1}) + 1"


def sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `df` and add each row's partition ID as `_slice` and its 1-based position in that partition as `_place`.

    Ties are broken by source partition ID, so even duplicate rows can be spread across slices.
    Range boundaries are sampled; the checkpoint keeps them stable across downstream reads and retries.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    return checkpoint(
        with_sql_columns(
            sorted_df,
            {"_slice": "spark_partition_id()", "_place": _ROW_NUMBER_IN_PARTITION},
        )
    )


def _preceding_rows_window(partition_cols: Sequence[str], order_by: str) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_cols))}"
        if partition_cols
        else ""
    )
    return f"OVER ({partition_clause} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _with_prior_slice_totals(
    sliced_df: DataFrame, group_cols: Sequence[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Add `_carry`, a struct of each expression's sum over the group's earlier slices, or null if there are none."""
    subtotals = sliced_df.groupBy(*group_cols, "_slice").agg(
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items())
    )
    window_sql = _preceding_rows_window(group_cols, "_slice")
    totals_sql = ", ".join(f"sum({name}) {window_sql} AS {name}" for name in sum_exprs)
    prior_totals = with_sql_columns(
        subtotals,
        {"_carry": f"if(count(*) {window_sql} > 0, struct({totals_sql}), NULL)"},
    ).drop(*sum_exprs)
    # Only the first group in a slice can have earlier slices, so the broadcast has at most one row per slice.
    return join_null_safe(
        sliced_df,
        F.broadcast(prior_totals.filter("_carry IS NOT NULL")),
        [*group_cols, "_slice"],
        "left",
    )


def with_preceding_totals(
    sliced_df: DataFrame, group_cols: Sequence[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Add a column per entry in `sum_exprs` that sums its SQL expression over the group's preceding rows (0 for the first row).

    `sliced_df` must come from `sort_into_slices`, sorted by `group_cols` first. Calls can be chained.
    """
    window_sql = _preceding_rows_window(["_slice", *group_cols], "_place")
    total_exprs = {
        name: f"coalesce(_carry.{name}, 0) + coalesce(sum({sql}) {window_sql}, 0)"
        for name, sql in sum_exprs.items()
    }
    return with_sql_columns(
        _with_prior_slice_totals(sliced_df, group_cols, sum_exprs), total_exprs
    ).drop("_carry")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in one shuffle. The result is sorted within and across partitions."""
    sliced_df = sort_into_slices(df, order_by)
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    slice_offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=0,
    )
    position_sql = (
        f"array({', '.join(f'{offset}L' for offset in slice_offsets)})[_slice] + _place"
    )
    return with_sql_columns(sliced_df, {output_col: position_sql}).drop(*SLICE_COLUMNS)


def number_rows_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. Null keys form their own group."""
    counted_df = with_preceding_totals(
        sort_into_slices(df, [*group_cols, *order_by]), group_cols, {"_n_before": "1"}
    )
    return with_sql_columns(counted_df, {output_col: "_n_before + 1"}).drop(
        "_n_before", *SLICE_COLUMNS
    )


def number_hot_key_rows(
    hot_df: DataFrame, key: str, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Number rows like `number_rows_by_group` in one shuffle. Requires a bounded number of keys, as from `hot_keys`."""
    sorted_df = number_rows(hot_df, [key, *order_by], "_row")
    key_offsets = F.broadcast(
        sorted_df.groupBy(key).agg(F.min("_row").alias("_first_row"))
    )
    numbered_df = join_null_safe(sorted_df, key_offsets, [key]).withColumn(
        output_col, F.expr("_row - _first_row + 1")
    )
    return numbered_df.drop("_row", "_first_row")


def with_rank_spans(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Prepare a histogram with columns `value` and `n_rows` for `value_at_rank`.

    Adds `n_below`, the number of rows in the group with a smaller value, and `n_total`, the group's row count.
    """
    sliced_df = sort_into_slices(histogram, [*group_cols, "value"])
    group_totals = sliced_df.groupBy(*group_cols).agg(F.sum("n_rows").alias("n_total"))
    return join_null_safe(
        with_preceding_totals(sliced_df, group_cols, {"n_below": "n_rows"}),
        group_totals,
        group_cols,
    )


def value_at_rank(rank_sql: str) -> Column:
    """Aggregate `with_rank_spans` output to the smallest value whose cumulative count is at least `rank_sql`."""
    return F.expr(f"min(if(n_below + n_rows >= {rank_sql}, value, NULL))")
