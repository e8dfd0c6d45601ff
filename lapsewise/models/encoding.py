"""Pipeline stages that encode table columns as numeric features."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lapsewise.functions.text import minhash_signature, quoted, trigrams
from lapsewise.models.string_embedding import StringEmbedding
from lapsewise.operators.skew import clear_partitioning

ENCODED, FEATURES = "encoded", "features"

MAX_CATEGORIES = 39
EMBEDDING_SIZE = 30

# MLlib trees do not accept nulls. These sentinels lie outside the range of real values, so missing values always fall
# on the low or high side of a split, or are split off on their own.
MISSING_LOW, MISSING_HIGH = -1e30, 1e30

_SECONDS_PER_DAY = 86_400


class TableEncoder(Estimator):
    """Fits a numeric encoding for each of `columns`.

    Numeric and boolean columns pass through. Dates expand to year, month, day and Unix seconds. Strings with up to
    `max_categories` distinct values are ordinal-encoded in code point order. Higher-cardinality strings become
    `embedding_size` features from a fitted `StringEmbedding`, or an always-null code if that size is 0.
    If `learn_embeddings` is False, MinHash signatures are used instead, which need no pass over the training data.
    """

    def __init__(
        self,
        columns: Sequence[str],
        max_categories: int = MAX_CATEGORIES,
        embedding_size: int = EMBEDDING_SIZE,
        learn_embeddings: bool = True,
    ) -> None:
        super().__init__()
        self.columns = list(columns)
        self.max_categories = max_categories
        self.embedding_size = embedding_size
        self.learn_embeddings = learn_embeddings

    def _fit(self, dataset: DataFrame) -> "TableEncoderModel":
        return TableEncoderModel(
            [self._recipe(dataset, column) for column in self.columns]
        )

    def _recipe(self, dataset: DataFrame, column: str) -> dict:
        data_type = dataset.schema[column].dataType
        if isinstance(data_type, (NumericType, BooleanType)):
            return {"column": column, "kind": "number"}
        if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
            return {"column": column, "kind": "date"}
        if not isinstance(data_type, StringType):
            raise TypeError(
                f"cannot encode {column} of type {data_type.simpleString()}"
            )

        distinct_values = (
            dataset.select(column)
            .dropna()
            .distinct()
            .orderBy(column)
            .limit(self.max_categories + 1)
        )
        categories = [row[0] for row in distinct_values.collect()]
        if len(categories) <= self.max_categories:
            return {"column": column, "kind": "code", "categories": categories}
        if self.embedding_size == 0:
            return {"column": column, "kind": "code", "categories": []}
        recipe = {"column": column, "kind": "embedding", "size": self.embedding_size}
        if self.learn_embeddings:
            recipe["learned"] = StringEmbedding.fit(
                dataset, column, self.embedding_size
            ).as_lists()
        return recipe


class TableEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds `encoded`, a struct with one double field per feature. Nulls and unseen categories are encoded as null."""

    recipes = Param(Params._dummy(), "recipes", "how each input column is encoded")

    def __init__(self, recipes: Sequence[dict] = ()) -> None:
        super().__init__()
        self._set(recipes=list(recipes))

    @property
    def feature_names(self) -> list[str]:
        """The field names of `encoded`, in order."""
        return list(self._features())

    @property
    def feature_sources(self) -> list[str]:
        """The source column of each feature in `feature_names`."""
        return [
            recipe["column"]
            for recipe in self.getOrDefault(self.recipes)
            for _ in _feature_expressions(recipe)
        ]

    def _features(self) -> dict[str, str]:
        recipes = self.getOrDefault(self.recipes)
        return {
            name: expr
            for recipe in recipes
            for name, expr in _feature_expressions(recipe).items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset
        for recipe in self.getOrDefault(self.recipes):
            column = recipe["column"]
            if recipe["kind"] == "code":
                df = df.withColumn(
                    f"_categories_{column}",
                    F.lit(recipe["categories"]).cast("array<string>"),
                )
            if recipe["kind"] == "embedding":
                df = df.join(
                    clear_partitioning(_with_text_embedding(dataset, recipe)),
                    column,
                    "left",
                )
        features_sql = ", ".join(
            f"double({expr}) AS {quoted(name)}"
            for name, expr in self._features().items()
        )
        return df.selectExpr(
            *map(quoted, dataset.columns), f"struct({features_sql}) AS {ENCODED}"
        )


def _with_text_embedding(df: DataFrame, recipe: dict) -> DataFrame:
    """Embed each distinct text once, since a few values usually account for most rows."""
    column = recipe["column"]
    texts_df = df.select(column).dropna().distinct()
    output_col = f"_embedded_{column}"
    if "learned" in recipe:
        return StringEmbedding.from_lists(recipe["learned"]).embed(
            texts_df, column, output_col
        )
    trigrams_df = texts_df.withColumn("_gram", F.explode(trigrams(F.col(column))))
    return trigrams_df.groupBy(column).agg(
        minhash_signature("_gram", recipe["size"]).alias(output_col)
    )


def _feature_expressions(recipe: dict) -> dict[str, str]:
    """Return the SQL expression for each feature derived from a column, keyed by feature name."""
    name = recipe["column"]
    quoted_name = quoted(name)
    if recipe["kind"] == "date":
        date_parts = {
            f"{name}_{part}": f"{part}({quoted_name})"
            for part in ("year", "month", "day")
        }
        return date_parts | {
            f"{name}_seconds": f"unix_date(date({quoted_name})) * {_SECONDS_PER_DAY}L"
        }
    if recipe["kind"] == "code":
        return {
            f"{name}_code": f"nullif(array_position({quoted(f'_categories_{name}')}, {quoted_name}), 0) - 1"
        }
    if recipe["kind"] == "embedding":
        return {
            f"{name}_{index:02}": f"{quoted(f'_embedded_{name}')}[{index}]"
            for index in range(recipe["size"])
        }
    return {name: quoted_name}


def _fill_missing_sql(expr: str, fill_value: float) -> str:
    return f"nanvl(coalesce({expr}, {fill_value}), {fill_value})"


def tree_inputs(fill_value: float = MISSING_LOW) -> Column:
    """Return `encoded` as an array for the trees, with nulls and NaNs replaced by `fill_value`."""
    return F.expr(
        f"transform(array({ENCODED}.*), number -> {_fill_missing_sql('number', fill_value)})"
    )


class Vectorizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the `features` vector, with each feature twice: imputed first with `MISSING_LOW`, then with `MISSING_HIGH`.

    By choosing between the two copies, each tree split learns a direction for missing values along with its threshold.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Build one expression per feature, since Spark interprets lambdas instead of generating code for them.
        exprs = [
            f"{ENCODED}.{quoted(name)}"
            for name in dataset.schema[ENCODED].dataType.names
        ]
        imputed = (
            _fill_missing_sql(expr, fill_value)
            for fill_value in (MISSING_LOW, MISSING_HIGH)
            for expr in exprs
        )
        return dataset.withColumn(
            FEATURES, array_to_vector(F.expr(f"array({', '.join(imputed)})"))
        )


def _log_count(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))


class LogStandardizer(Estimator):
    """Scales skewed counts for a linear model: ln(1 + x), or 0 if null or negative, to zero mean and unit variance."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__()
        self.columns = list(columns)

    def _fit(self, dataset: DataFrame) -> "LogStandardizerModel":
        def mean_and_stddev(value: Column) -> Column:
            return F.array(
                F.avg(value), F.when(F.min(value) < F.max(value), F.stddev_pop(value))
            )

        stats = dataset.agg(
            *(mean_and_stddev(_log_count(F.col(column))) for column in self.columns)
        ).first()
        return LogStandardizerModel(dict(zip(self.columns, stats)))


class LogStandardizerModel(Model):
    """Adds the `features` vector. Columns that were constant in training have no standard deviation and map to 0."""

    def __init__(
        self, means_and_deviations: Mapping[str, Sequence[float | None]]
    ) -> None:
        super().__init__()
        self.means_and_deviations = dict(means_and_deviations)

    def standardized(self, column: str, value: Column) -> Column:
        """Log-transform and standardize `value` using the statistics fitted for `column`."""
        mean, stddev = self.means_and_deviations[column]
        return (_log_count(value) - mean) / stddev if stddev else F.lit(0.0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = (
            self.standardized(column, F.col(column))
            for column in self.means_and_deviations
        )
        return dataset.withColumn(FEATURES, array_to_vector(F.array(*features)))
