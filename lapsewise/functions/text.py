"""SQL identifier quoting and numeric text embeddings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_GRAM_LENGTH = 3


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def trigrams(text: Column) -> Column:
    """Return the distinct lowercase character trigrams of a string. Padding gives even an empty string one trigram."""
    padded = F.concat(F.lit("  "), F.lower(text), F.lit(" "))
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{_GRAM_LENGTH}}}))."), 1)
    )


def char_wb_ngrams(text: Column, lengths: Sequence[int] = (3, 4)) -> Column:
    """Return the lowercase character n-grams of the given lengths within each space-padded word, keeping duplicates."""
    padded = F.concat(
        F.lit(" "), F.regexp_replace(F.lower(text), r"(?U)\s+", " "), F.lit(" ")
    )
    return F.concat(
        *(
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.[^ ]{{{n - 2}}}.))."), 1)
            for n in lengths
        )
    )


def minhash_signature(name: str, size: int) -> Column:
    """Aggregate function: return the MinHash signature of a column, as an array of `size` values from 0 to 1.

    Over `trigrams`, the fraction of matching components approximates the Jaccard similarity of two texts,
    so a tree can split on "contains this word" (Cerda and Varoquaux, 2020). No fitting is required.
    """
    components = (
        f"min(xxhash64({seed}, {quoted(name)})) / pow(2, 64) + 0.5"
        for seed in range(size)
    )
    return F.expr(f"array({', '.join(components)})")
