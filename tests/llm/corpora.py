"""Small synthetic test corpora and assertion helpers."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_df, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "an ber ca do el fi gor hu in ja ke lo mu ne or pa qui ra su ti".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudo-words mixed with a few frequent stop words."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else pseudo_word
        )
        words.append(
            word
            + (".\n" if position % 40 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(words).strip()


def junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text by corrupting `prose` with symbols or all caps."""
    words = prose(seed, n_words).split()
    return "### ".join(words) if seed % 2 else "!! ".join(words).upper()


def make_fuzz_texts(seed: int, n_texts: int) -> list[str]:
    """Generate short texts for fuzzing tokenizers: contractions, whitespace variants, accents and random code points."""
    rng = random.Random(seed)
    combining_codepoints = [0x301, 0x327, 0x338, 0x1100, 0x1161]
    whitespace_codepoints = [0x0B, 0x1C, 0x85, 0xA0, 0x2003, 0x3000]
    fragments = [
        *"'''strevmlld  \t\n\r\x00.,;!)1٣²İıΣẞÅé東🙂",
        *map(chr, combining_codepoints + whitespace_codepoints),
    ]
    fragments += [
        "'ll",
        "'RE",
        "the",
        " and",
        "aaaa",
        "    ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "</w>",
        "<0x0A>",
    ]

    def sample_fragment() -> str:
        codepoint = rng.randrange(rng.choice([0x250, 0x3000, 0x20000, 0x110000]))
        return (
            rng.choice(fragments)
            if rng.random() < 0.85 or 0xD800 <= codepoint < 0xE000
            else chr(codepoint)
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randrange(30)))
        for _ in range(n_texts)
    ]


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "web"),
    (4, "one", "books"),
    (5, "Two  WORDS", "books"),
    (6, "Two\nWORDS", "Äußeres"),
    (
        7,
        "naïve ÉCOLE 東京 🙂 a\xa0b c d e\x85f g\x1ch \x00 it's 12 345 <|endoftext|> é ́",
        "web",
    ),
    (8, prose(8, 60_000), "books"),
    (9, "x" * 30_000, "web"),
    (10, prose(10), "web"),
    (10, prose(10), "web"),
    (11, prose(10), "news"),
    (12, prose(12), "news"),
    (12, prose(13), "news"),
    (None, prose(12), "news"),
    (None, prose(14), None),
    (-(2**63), prose(15), ""),
    (
        2**63 - 1,
        "a b c a b c a b c\na b c a b c a b c\n \n \nAll rights reserved. CC-BY cc by",
        "",
    ),
]

# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMN_NAMES = "score hits size Target copies kept n_words labels token_ids key fingerprint locator".split()
CONFLICTING_COLUMN_NAMES += ["decoded", "stays", "_key", "_unit", "_plan"]


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text, source) tuples or plain strings, which get their index as `doc_id`."""
    normalized_rows = [
        row if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, normalized_rows, DOCUMENTS_SCHEMA)


def write_corpus(data_dir, rows, labels=()) -> str:
    """Write documents and (doc_id, quality, toxic) labels as Parquet input tables, and return the directory path."""
    table_specs = {
        "documents": (
            rows,
            {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
        ),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
    }
    for name, (table_rows, column_types) in table_specs.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in table_rows],
            pa.schema(column_types),
        )
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    """Read one column of an input table into a dict keyed by `doc_id`."""
    return dict(
        collect_tuples(
            pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
        )
    )


def assert_columns_match_sql(actual, sql: str, data_dir: str) -> None:
    """Assert that `actual` matches the DuckDB result of `sql` on the columns it selects, ignoring row order."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert Counter(collect_tuples(actual.select(*expected.column_names))) == Counter(
        collect_tuples(expected)
    )


def assert_adds_columns(result, docs, added_cols: list[str]) -> list:
    """Assert that `result` equals `docs` with `added_cols` added or replaced, and return its collected rows."""
    passthrough_cols = [name for name in docs.columns if name.lower() not in added_cols]
    assert sorted(result.columns) == sorted([*passthrough_cols, *added_cols])
    rows = result.collect()
    actual, expected = (
        Counter(tuple(row[name] for name in passthrough_cols) for row in collected_rows)
        for collected_rows in (rows, docs.collect())
    )
    assert actual == expected
    return rows


def compute_holdout_tpr_tnr(scores, labels: dict) -> tuple[float, float]:
    """Return the true positive rate and true negative rate on the holdout set."""
    confusion_counts = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    return tuple(
        confusion_counts[label, label]
        / (confusion_counts[label, 0] + confusion_counts[label, 1])
        for label in (1, 0)
    )
