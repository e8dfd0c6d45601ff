"""Bit-pack several small counts into one bigint to reduce shuffle size, since each column takes eight bytes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lapsewise.functions.text import quoted
from lapsewise.operators.frames import with_sql_columns

# Packing produces two columns, so it only saves space for three or more. The eighth byte holds the sign bit.
_FEWEST_COLUMNS, _MOST_COLUMNS = 3, 7


class BytePacker:
    """Losslessly packs the bigint columns among `columns` into one byte each.

    A byte encodes null or a count from 0 to 254. A row with any other value falls back to storing all its values in an array.
    """

    def __init__(self, df: DataFrame, columns: Iterable[str]) -> None:
        bigint_cols = [
            name for name in dict.fromkeys(columns) if (name, "bigint") in df.dtypes
        ]
        self._names = (
            bigint_cols[:_MOST_COLUMNS] if len(bigint_cols) >= _FEWEST_COLUMNS else []
        )

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the columns with `_bytes` and `_outsized`, exactly one of which is null in each row."""
        if not self._names:
            return df
        quoted_cols = list(map(quoted, self._names))
        in_range_sql = f"least(0, {', '.join(quoted_cols)}) = 0 AND greatest(0, {', '.join(quoted_cols)}) < 255"
        packed_sql = " | ".join(
            f"shiftleft(coalesce({column} + 1, 0), {8 * index})"
            for index, column in enumerate(quoted_cols)
        )
        pack_exprs = {
            "_bytes": f"if({in_range_sql}, {packed_sql}, NULL)",
            "_outsized": f"if({in_range_sql}, NULL, array({', '.join(quoted_cols)}))",
        }
        return with_sql_columns(df, pack_exprs).drop(*self._names)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the packed columns, appending them after all other columns."""
        unpack_exprs = {
            name: f"nvl2(_bytes, nullif(shiftright(_bytes, {8 * index}) & 255, 0) - 1, _outsized[{index}])"
            for index, name in enumerate(self._names)
        }
        return with_sql_columns(df, unpack_exprs).drop("_bytes", "_outsized")
