"""Read, validate and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from lapsewise.sources.schemas import TABLE_SCHEMAS

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    return actual == expected


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate `df` against `schema` and upcast narrower integer columns. Extra columns pass through."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is "
        + (
            actual_types[field.name].simpleString()
            if field.name in actual_types
            else "missing"
        )
        for field in schema
        if field.name not in actual_types
        or not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
    fields_to_cast = [
        field for field in schema if actual_types[field.name] != field.dataType
    ]
    return df.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in fields_to_cast}
    )


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table `name` under `base_dir`. It may be a single file or a directory of files."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df`, and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
