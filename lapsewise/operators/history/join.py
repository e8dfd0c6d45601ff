"""Point-in-time joins of a main table with a history table."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.frames import union_by_name
from lapsewise.operators.history import (
    decay,
    holistic,
    moments,
    own_dates,
    pairs,
    segments,
    totals,
    value_counts,
)
from lapsewise.operators.history.periods import filter_visible_rows
from lapsewise.operators.history.sequences import (
    make_ewm_mean_feature,
    make_moment_feature,
)
from lapsewise.operators.history.spec import (
    DAY,
    KEY,
    ByValue,
    Feature,
    History,
    Mergeable,
    Ordered,
    Quantile,
    with_feature_input_columns,
)
from lapsewise.operators.history.trailing import compute_trailing_features
from lapsewise.operators.ordering import number_hot_key_rows
from lapsewise.operators.short_keys import can_hash_keys, hash_key
from lapsewise.operators.skew import (
    find_large_keys,
    materialize_broadcast_keys,
    split_hot_keys,
    split_by_broadcast_keys,
    salted_join,
    clear_partitioning,
)
from lapsewise.sources.scratch import materialize

_FeatureBuilder = Callable[[History, DataFrame, Sequence[Feature]], DataFrame]

_FEATURE_BUILDERS: dict[str, _FeatureBuilder] = {
    **dict.fromkeys(totals.FORMULAS, totals.running_totals),
    **dict.fromkeys(moments.FORMULAS, moments.running_moments),
    **dict.fromkeys(value_counts.OPERATIONS, value_counts.from_value_counts),
    "ewm_mean": decay.decayed_means,
    "approx_n_unique": holistic.estimated_distinct_counts,
    "unique": holistic.distinct_lists,
    "implode": holistic.whole_history_aggregates,
}


def _group_features_by_builder(
    features: Sequence[Feature],
) -> dict[_FeatureBuilder, list[Feature]]:
    """Group features that can be computed together, keyed by their builder function."""
    groups = defaultdict(list)
    for feature in features:
        if callable(feature.operation):
            groups[holistic.whole_history_aggregates].append(feature)
        elif isinstance(feature.operation, Mergeable):
            groups[totals.running_totals].append(feature)
        elif isinstance(feature.operation, Ordered):
            groups[segments.ordered_aggregates].append(feature)
        elif isinstance(feature.operation, (Quantile, ByValue)):
            groups[value_counts.from_value_counts].append(feature)
        elif feature.operation in _FEATURE_BUILDERS:
            groups[_FEATURE_BUILDERS[feature.operation]].append(feature)
        else:
            raise ValueError(
                f"unknown operation {feature.operation!r}; choose from {sorted(_FEATURE_BUILDERS)}"
            )
    for builder_with_totals in (
        decay.decayed_means,
        holistic.estimated_distinct_counts,
    ):
        if builder_with_totals in groups:
            groups[builder_with_totals] += groups.pop(totals.running_totals, [])
    return groups


def _build_feature_tables(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> Iterator[DataFrame]:
    """Yield tables that together cover all features, each with at most one row per probe."""
    for builder, feature_group in _group_features_by_builder(
        [feature for feature in features if not feature.last_days]
    ).items():
        yield builder(history, probes, feature_group)
    if trailing_features := [feature for feature in features if feature.last_days]:
        yield from compute_trailing_features(
            history, probes, trailing_features, _build_feature_tables
        )


def _build_tables_by_key_size(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> list[DataFrame]:
    """Like `_build_feature_tables`, but limit multi-shuffle plans to heavy keys where a pair join can handle the rest."""

    def build_general_tables(
        history_subset: History,
        probe_subset: DataFrame,
        feature_subset: Sequence[Feature],
    ) -> list[DataFrame]:
        history_subset, feature_subset = with_feature_input_columns(
            history_subset, feature_subset
        )
        return list(_build_feature_tables(history_subset, probe_subset, feature_subset))

    pair_features = pairs.select_pair_join_features(features)
    heavy_keys = None
    if pair_features:
        probes = materialize(
            probes.repartition(KEY).sortWithinPartitions(KEY, DAY), "probes"
        )
        heavy_keys = materialize_broadcast_keys(
            pairs.find_heavy_keys(history, probes, pair_features)
        )
    if heavy_keys is None:
        return build_general_tables(history, probes, features)

    row_split = split_by_broadcast_keys(history.rows, history.key, heavy_keys)
    probe_split = split_by_broadcast_keys(probes, KEY, heavy_keys)
    table = pairs.compute_pair_join_features(
        replace(history, rows=row_split.ordinary), probe_split.ordinary, pair_features
    )
    if not probe_split.hot.isEmpty():
        table = union_by_name(
            [
                table,
                _join_feature_tables(
                    probe_split.hot,
                    build_general_tables(
                        replace(history, rows=row_split.hot),
                        probe_split.hot,
                        pair_features,
                    ),
                ),
            ]
        )
    return [
        table,
        *build_general_tables(
            history,
            probes,
            [feature for feature in features if feature not in pair_features],
        ),
    ]


def _join_feature_tables(rows: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    for table in tables:
        rows = clear_partitioning(
            rows.join(clear_partitioning(table), [KEY, DAY], "left")
        )
    return rows


def _join_copartitioned_tables(
    rows: DataFrame, tables: Sequence[DataFrame]
) -> DataFrame:
    """Like `_join_feature_tables`, but without reshuffling tables that are already partitioned by key.

    Dates are matched with BETWEEN because an equality condition would make Spark shuffle the tables again.
    """
    join_condition = F.expr(f"{KEY} = _its_key AND {DAY} BETWEEN _its_day AND _its_day")
    for table in tables:
        renamed_table = table.withColumnsRenamed({KEY: "_its_key", DAY: "_its_day"})
        rows = rows.join(renamed_table, join_condition, "left").drop(
            "_its_key", "_its_day"
        )
    return rows


def _as_ordered_aggregate(history: History, feature: Feature) -> Feature | None:
    """Rewrite a built-in operation as `Ordered` if its default builder would duplicate rows or overload one task.

    Return None if no rewrite is needed.
    """
    if feature.operation == "ewm_mean" and (
        feature.last_days or history.time_type != "date"
    ):
        return make_ewm_mean_feature(history, feature)
    return (
        make_moment_feature(feature)
        if feature.last_days and feature.operation in moments.FORMULAS
        else None
    )


def _validate_unique_column_names(
    columns: Sequence[str], features: Sequence[Feature]
) -> None:
    duplicates = [
        name
        for name, count in Counter([*columns, *(f.name for f in features)]).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"more than one column would be named {', '.join(duplicates)}")


def _with_hashed_keys(
    main: DataFrame, history: History, key: str
) -> tuple[History, Column]:
    """Return the history and the join key of `main`, hashing `long_keys` on both sides if results stay exact."""
    should_hash = history.long_keys and history.known_hot_keys is None
    if not (
        should_hash
        and can_hash_keys(main.select(key), history.rows.select(history.key))
    ):
        return history, F.col(key)
    rows = history.rows.withColumn("_short_key", hash_key(history.key))
    return replace(
        history, rows=rows, key="_short_key", tie_breakers=history.same_day_order
    ), hash_key(key)


def _prepare_main_and_probes(
    main: DataFrame, history: History, key: Column, date: str, few_per_key: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return `main` with `KEY` and `DAY` columns added, and its probes: the distinct non-null (key, date) pairs."""
    keyed_main = main.withColumns({KEY: key, DAY: history.time_of(main, date)})
    key_dates = keyed_main.select(KEY, DAY).filter(
        f"{KEY} IS NOT NULL AND {DAY} IS NOT NULL"
    )
    return (
        keyed_main,
        (key_dates.repartition(KEY) if few_per_key else key_dates).distinct(),
    )


def attach_history(
    main: DataFrame,
    history: History,
    features: Sequence[Feature],
    *,
    key: str,
    date: str,
    few_per_key: bool = False,
) -> DataFrame:
    """Add features to each row of `main`, computed from history rows with the same key and a strictly earlier date.

    Each input row appears exactly once, with columns ordered as key, date, other columns, then features. For a row
    without history all features are null, including counts. A null key or date matches no history. A feature with
    `last_days` also excludes rows older than that window.

    Set `few_per_key` if `main` has at most a few dozen rows per key, as on a monthly grid. Its rows are then
    co-partitioned with their features, which avoids shuffling the feature tables. Results do not change.

    Operations skip nulls unless noted:

    - sum (0 if all are null), mean, product, min, max, median, mode (ties resolve to the smallest value)
    - any `Quantile`; var, std (sample); skew, kurtosis (population, excess)
    - count, null_count, len (all rows)
    - any, all, for booleans (false and true respectively if all are null)
    - first, last: that row's value, even if null
    - n_unique, approx_n_unique: null counts as a value
    - unique, implode: ordered lists of distinct values and of all values respectively, including nulls
    - ewm_mean: the time-decayed mean, see `decay`
    - custom: a `Mergeable`, `Ordered` or `ByValue`, or any function from a column to a Spark aggregate
    """
    _validate_unique_column_names(main.columns, features)
    features = [
        _as_ordered_aggregate(history, feature) or feature for feature in features
    ]
    history, join_key = _with_hashed_keys(main, history, key)
    keyed_main, probes = _prepare_main_and_probes(
        main, history, join_key, date, few_per_key
    )
    joined = (_join_copartitioned_tables if few_per_key else _join_feature_tables)(
        keyed_main, _build_tables_by_key_size(history, probes, features)
    )
    return joined.select(
        *dict.fromkeys([key, date, *main.columns]),
        *(feature.name for feature in features),
    )


def backfill(
    history: History, features: Sequence[Feature], date: str = "as_of_date"
) -> DataFrame:
    """Compute features as `attach_history` does for every key and date in the history, as of the start of that date."""
    _validate_unique_column_names([history.key, date], features)

    def backfill_with_probes(
        history_subset: History, feature_subset: Sequence[Feature]
    ) -> DataFrame:
        dates = (
            history_subset.dated_rows()
            .select(history_subset.key, F.col(DAY).alias(date))
            .distinct()
        )
        return attach_history(
            materialize(dates, "dates"),
            history_subset,
            feature_subset,
            key=history_subset.key,
            date=date,
        )

    expanding_features = list(filter(own_dates.suits, features))
    large_keys = (
        materialize_broadcast_keys(find_large_keys(history.rows, history.key))
        if expanding_features
        else None
    )
    if large_keys is None:
        return backfill_with_probes(history, features)

    regular_history, hot_history = (
        replace(history, rows=rows)
        for rows in split_by_broadcast_keys(history.rows, history.key, large_keys)
    )
    table = own_dates.running_features(
        regular_history, expanding_features
    ).withColumnsRenamed({KEY: history.key, DAY: date})
    if not large_keys.isEmpty():
        table = union_by_name(
            [table, backfill_with_probes(hot_history, expanding_features)]
        )
    if remaining_features := [
        feature for feature in features if feature not in expanding_features
    ]:
        table = attach_history(
            materialize(table, "dates"),
            history,
            remaining_features,
            key=history.key,
            date=date,
        )
    return table.select(history.key, date, *(feature.name for feature in features))


def unroll_history(
    main: DataFrame, history: History, columns: Sequence[str], *, key: str, date: str
) -> DataFrame:
    """Join each row of `main` to each of its history rows, adding a 1-based `position` and `columns`.

    A row without history appears once, with nulls. This is equivalent to zipping and exploding 'implode' features,
    but never collects a history into one array or numbers a hot key's rows in a single task.
    """
    keyed_main, probes = _prepare_main_and_probes(main, history, F.col(key), date)
    order_columns = [DAY, *history.same_day_order]
    rows = history.dated_rows().select(*dict.fromkeys([KEY, *order_columns, *columns]))

    hot_keys = history.hottest_keys()
    regular_rows, hot_rows = split_hot_keys(rows, KEY, hot_keys)
    position = (
        F.row_number()
        .over(Window.partitionBy(KEY).orderBy(*order_columns))
        .cast("long")
    )
    numbered_rows = filter_visible_rows(regular_rows, probes).withColumn(
        "position", position
    )
    if hot_keys:
        numbered_rows = numbered_rows.unionByName(
            number_hot_key_rows(hot_rows, KEY, order_columns)
        )

    # Use an inner join, because Spark cannot split skewed partitions on the nullable side of an outer join.
    main_side = keyed_main.withColumnsRenamed({KEY: "_asking_key", DAY: "_asking_day"})
    join_condition = F.expr(f"_asking_key = {KEY} AND {DAY} < _asking_day")
    history_side = clear_partitioning(
        numbered_rows.select(KEY, DAY, "position", *columns)
    )
    matched = salted_join(
        history_side,
        main_side,
        join_condition,
        "inner",
        keys=(KEY, "_asking_key"),
        hot=hot_keys,
        by="position",
    )
    unmatched = main_side.join(
        clear_partitioning(rows.groupBy(KEY).agg(F.min(DAY).alias(DAY))),
        join_condition,
        "left_anti",
    )
    return union_by_name([matched, unmatched]).select(
        *main.columns, "position", *columns
    )
