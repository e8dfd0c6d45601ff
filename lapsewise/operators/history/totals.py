"""Features that follow from running totals: sums, means, counts, extremes, first and last values, any `Mergeable`."""

from collections.abc import Callable, Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.text import quoted
from lapsewise.operators.history.periods import accumulate_periods, assign_probe_periods
from lapsewise.operators.history.spec import DAY, KEY, Feature, History, Mergeable

# Each base aggregate pairs a function that can be reapplied to its own results with a SQL template for its per-row input.
_BASE_AGGREGATES = {
    "rows": (F.sum, "1L"),
    "values": (F.sum, "bigint({value} IS NOT NULL)"),
    "sum": (F.sum, "{value}"),
    "product": (F.product, "double({value})"),
    "min": (F.min, "{value}"),
    "max": (F.max, "{value}"),
    "first_row": (F.min, "{row}"),
    "last_row": (F.max, "{row}"),
}

FORMULAS = {
    "sum": "coalesce({sum}, 0)",
    "mean": "try_divide({sum}, {values})",
    "product": "{product}",
    "min": "{min}",
    "max": "{max}",
    "len": "{rows}",
    "count": "{values}",
    "null_count": "{rows} - {values}",
    "any": "coalesce({max}, false)",
    "all": "coalesce({min}, true)",
    "first": "{first_row}.{value}",
    "last": "{last_row}.{value}",
}


class BaseAggregates:
    """The deduplicated base aggregates needed to compute a set of features.

    Attributes:
        terms: maps each aggregate's column name to the SQL expression for its per-row input.
        merges: maps each aggregate's column name to the function that combines its inputs or partial results.
        results: the features, as expressions over those columns.
    """

    def __init__(self, history: History, features: Sequence[Feature]) -> None:
        row_columns = dict.fromkeys(
            [*history.order, *(feature.column for feature in features)]
        )
        self._row = f"struct({', '.join(map(quoted, row_columns))})"
        self._schema = history.rows.schema
        self._names: dict[tuple[Callable, str], str] = {}
        self.terms: dict[str, str] = {}
        self.merges: dict[str, Callable[[Column | str], Column]] = {}
        self.results = [self.result(feature) for feature in features]

    def aggregates(self) -> list[Column]:
        """Return the expressions that compute the base aggregates over a group of history rows."""
        return [
            self.merges[name](F.expr(term)).alias(name)
            for name, term in self.terms.items()
        ]

    def needed_by(self, features: Sequence[Feature]) -> list[str]:
        """Return the column names of the base aggregates that the given features depend on."""
        return sorted(
            {name for feature in features for name in self._names_for(feature).values()}
        )

    def result(self, feature: Feature, within: str | None = None) -> Column:
        """Build a feature's expression from the base aggregate columns, or from the fields of the struct `within`."""
        names = {
            kind: f"{within}.{name}" if within else name
            for kind, name in self._names_for(feature).items()
        }
        if isinstance(feature.operation, Mergeable):
            aggregate_struct = F.struct(
                *(F.col(name).alias(field) for field, name in names.items())
            )
            return feature.operation.finish(aggregate_struct).alias(feature.name)
        return F.expr(
            FORMULAS[feature.operation].format(value=quoted(feature.column), **names)
        ).alias(feature.name)

    def _names_for(self, feature: Feature) -> dict[str, str]:
        value = quoted(feature.column)
        if isinstance(feature.operation, Mergeable):
            fields = self._schema[feature.column].dataType.names
            return {
                field: self._name_of(
                    feature.operation.merge, f"{value}.{quoted(field)}"
                )
                for field in fields
            }
        formula_parts = Formatter().parse(FORMULAS[feature.operation])
        required_aggregates = (
            (kind, *_BASE_AGGREGATES[kind])
            for _, kind, _, _ in formula_parts
            if kind in _BASE_AGGREGATES
        )
        return {
            kind: self._name_of(merge, term.format(value=value, row=self._row))
            for kind, merge, term in required_aggregates
        }

    def _name_of(self, merge: Callable[[Column | str], Column], term: str) -> str:
        name = self._names.setdefault((merge, term), f"_total_{len(self._names)}")
        self.terms[name], self.merges[name] = term, merge
        return name


def running_totals(
    history: History, probes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute the features whose operation is in `FORMULAS` or is `Mergeable`, for each probe that has a history."""
    base_aggregates = BaseAggregates(history, features)
    periods = (
        assign_probe_periods(history, probes)
        .groupBy(KEY, DAY)
        .agg(*base_aggregates.aggregates())
    )
    return accumulate_periods(periods, probes, base_aggregates.merges).select(
        KEY, DAY, *base_aggregates.results
    )
