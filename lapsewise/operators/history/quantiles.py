"""Exact running medians and quantiles, computed by descending a tree of prefix counts over value ranks.

For most keys, the counts per value and period fit in one page, which `rank_search` searches after a single shuffle.

A hot key's counts are numbered in value order and split into pages, which form the leaves of a tree with a fanout of
16. A search for the r-th value of a probe's history starts at the root. Cumulative sums over time give each child's
row count as of the probe's date, and the search descends into the child that contains its rank.

Each level processes every count and search once, so the cost is O((values + probes) * depth), not O(values * probes).
A window partition holds one node of one key, with at most a few rows per probe, so no task holds all of a hot key's
values.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.frames import explode_literals, union_by_name, with_sql_columns
from lapsewise.operators.history.periods import with_expiry_deltas
from lapsewise.operators.history.rank_search import search_pages
from lapsewise.operators.history.spec import DAY, KEY
from lapsewise.operators.ordering import number_rows
from lapsewise.operators.skew import clear_partitioning
from lapsewise.sources.scratch import materialize

_CHILDREN = 16
_COUNTS_PER_PAGE = 2**16

# The key comes first because Spark sorts fastest when the leading column has high cardinality.
_SERIES_KEY = [KEY, "_column"]


def running_quantiles(
    counts: DataFrame, probes: DataFrame, wanted: Mapping[str, tuple[int, float]]
) -> DataFrame:
    """Compute the requested quantiles for each probe whose history has at least one value.

    `wanted` maps each output column name to a `_column` index and a quantile level. `counts` holds the row count `_n`
    per `_column` index, key, non-null `_value` and period. An expired count is subtracted from the page it was added
    to, so a node's row count is never negative.
    """
    quantile_specs = list(wanted.values())
    column_probes = probes.withColumn(
        "_column", explode_literals({column for column, _ in quantile_specs}, "int")
    )
    hot_series = materialize(
        counts.groupBy(_SERIES_KEY).count().filter(F.col("count") > _COUNTS_PER_PAGE),
        "crowded",
    )
    if hot_series.isEmpty():
        rows = _build_single_page_searches(counts, column_probes, quantile_specs)
    else:
        rows = union_by_name(
            build_searches(
                *(
                    clear_partitioning(df.join(hot_series, _SERIES_KEY, how))
                    for df in (counts, column_probes)
                ),
                quantile_specs,
            )
            for build_searches, how in (
                (_build_single_page_searches, "left_anti"),
                (_build_multi_page_searches, "left_semi"),
            )
        )
    results = search_pages(
        rows, [*_SERIES_KEY, "_page"], kept=[KEY, DAY, "_quantile", "_weight"]
    )

    def build_quantile_sql(index: int) -> str:
        value = f"if(_quantile = {index}, _value, NULL)"
        return f"if(min({value}) = max({value}), min({value}), sum(_weight * {value}))"

    return results.groupBy(KEY, DAY).agg(
        *(
            F.expr(build_quantile_sql(index)).alias(name)
            for index, name in enumerate(wanted)
        )
    )


def _build_single_page_searches(
    counts: DataFrame, asking: DataFrame, wanted: list[tuple[int, float]]
) -> DataFrame:
    """Union the counts with one search by `_share` per probe and quantile, all in a single page."""
    searches = with_sql_columns(
        _explode_quantiles(asking, wanted), {"_rank": "bigint(NULL)", "_weight": "1D"}
    )
    return with_sql_columns(
        union_by_name([with_expiry_deltas(counts), searches]), {"_page": "0L"}
    )


def _build_multi_page_searches(
    counts: DataFrame, asking: DataFrame, wanted: list[tuple[int, float]]
) -> DataFrame:
    """Split the counts into pages by ascending value and add searches by `_rank`, each routed to its target page."""
    numbered = number_rows(counts, [KEY, "_column", "_value"], "_page")
    leaves = with_expiry_deltas(
        with_sql_columns(numbered, {"_page": f"_page div {_COUNTS_PER_PAGE}"})
    )
    pages = leaves.groupBy(*_SERIES_KEY, DAY, "_page").agg(F.sum("_n").alias("_n"))
    return union_by_name(
        [
            leaves,
            _assign_search_pages(
                materialize(_build_rank_searches(pages, asking, wanted), "searches"),
                pages,
            ),
        ]
    )


def _explode_quantiles(asking: DataFrame, wanted: list[tuple[int, float]]) -> DataFrame:
    """Emit each row once per quantile requested for its `_column`, adding the `_quantile` index and `_share` level."""
    quantiles = ", ".join(
        f"struct({index}, {column}, {level}D)"
        for index, (column, level) in enumerate(wanted)
    )
    exploded = asking.selectExpr(
        "*", f"inline(array({quantiles})) AS (_quantile, _of_column, _share)"
    )
    return exploded.filter("_column = _of_column").drop("_of_column")


def _build_rank_searches(
    pages: DataFrame, asking: DataFrame, wanted: list[tuple[int, float]]
) -> DataFrame:
    """Return the 1-based `_rank` and interpolation `_weight` of the one or two values per probe and `_quantile`."""
    periods = union_by_name([pages, asking]).groupBy(*_SERIES_KEY, DAY)
    periods = periods.agg(
        F.sum("_n").alias("_n"),
        F.min("_page").alias("_low"),
        F.max("_page").alias("_high"),
    )
    partition_clause = f"PARTITION BY {KEY}, _column"
    series_stats = periods.selectExpr(
        *_SERIES_KEY,
        DAY,
        f"sum(_n) OVER ({partition_clause} ORDER BY {DAY}) AS _n_values",
        f"min(_low) OVER ({partition_clause}) AS _first_page",
        f"max(_high) OVER ({partition_clause}) - min(_low) OVER ({partition_clause}) + 1 AS _n_pages",
    )
    positions = with_sql_columns(
        _explode_quantiles(series_stats.filter("_n_values > 0"), wanted),
        {"_place": "(_n_values - 1) * _share"},
    )
    adjacent_ranks = "struct(floor(_place) + 1, 1 - _place % 1), struct(floor(_place) + 2, _place % 1)"
    searches = positions.selectExpr(
        "*", f"inline(array({adjacent_ranks})) AS (_rank, _weight)"
    ).filter("_weight > 0")
    return searches.select(
        *_SERIES_KEY, DAY, "_first_page", "_n_pages", "_quantile", "_rank", "_weight"
    )


def _assign_search_pages(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Assign each search its `_page` and its `_rank` within that page.

    Each key enters the tree descent at the level its page count requires.
    """
    (max_pages,) = searches.agg(F.coalesce(F.max("_n_pages"), F.lit(1))).first()
    page_ranges = (
        searches.filter("_n_pages > 1")
        .select(*_SERIES_KEY, "_first_page", "_n_pages")
        .distinct()
    )
    pages_with_ranges = clear_partitioning(pages).join(
        clear_partitioning(page_ranges), _SERIES_KEY
    )

    searches = searches.withColumn("_at", F.lit(0))
    active_searches = searches.limit(0)
    for width in (
        _CHILDREN**level for level in reversed(range(max_pages.bit_length()))
    ):
        if width < max_pages:
            child_offset = F.expr(f"(_page - _first_page) div {width} * {width} AS _at")
            child_counts = (
                pages_with_ranges.filter(f"_n_pages > {width}")
                .groupBy(*_SERIES_KEY, DAY, child_offset)
                .agg(F.sum("_n").alias("_n"))
            )
            new_searches = searches.filter(
                f"_n_pages > {width} AND _n_pages <= {width * _CHILDREN}"
            )
            active_searches = (
                _descend_tree_level(
                    union_by_name([child_counts, active_searches, new_searches]), width
                )
                .filter("_rank IS NOT NULL")
                .drop("_n")
            )
    assigned = with_sql_columns(
        union_by_name([searches.filter("_n_pages = 1"), active_searches]),
        {"_page": "_first_page + _at"},
    )
    return assigned.drop("_first_page", "_n_pages", "_at")


def _descend_tree_level(rows: DataFrame, width: int) -> DataFrame:
    """Advance each search from the start of its node to the start of the child that contains its `_rank`.

    Each child spans `width` pages. The other rows hold a row count `_n` at page offset `_at` and are left unchanged.
    """
    partition_cols = ", ".join(["_node", *_SERIES_KEY])
    running_window = f"OVER (PARTITION BY {partition_cols} ORDER BY {DAY}, _rank NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    prefix_counts = {
        f"_before_{n}": f"sum(if(_child < {n}, coalesce(_n, 0), 0)) {running_window}"
        for n in range(1, _CHILDREN)
    }
    updates = {
        "_at": f"_at + {width} * ({' + '.join(f'if({name} < _rank, 1L, 0L)' for name in prefix_counts)})",
        "_rank": f"_rank - greatest(0, {', '.join(f'if({name} < _rank, {name}, 0)' for name in prefix_counts)})",
    }
    node_rows = with_sql_columns(
        rows,
        {
            "_node": f"_at div {width * _CHILDREN}",
            "_child": f"_at div {width} % {_CHILDREN}",
        },
    )
    return with_sql_columns(with_sql_columns(node_rows, prefix_counts), updates).drop(
        "_node", "_child", *prefix_counts
    )
