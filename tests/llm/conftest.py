import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    junk,
    prose,
    write_corpus,
)
from tests.support import make_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: nulls, blank and very long texts, ties, duplicates, and extra columns with conflicting names."""
    return make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Corpus directory containing the edge-case texts with unique IDs and no labels."""
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [(doc_id, *row[1:]) for doc_id, row in enumerate(EDGE_CASE_ROWS)],
    )


@pytest.fixture(scope="session")
def rated(spark):
    """Documents, every third one low quality, and their quality labels, including some invalid ones."""
    texts = [
        (prose if doc_id % 3 else junk)(doc_id, 60 + doc_id) for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(236)] + [
        (236, None),
        (237, 7),
        (None, 1),
        (1, 1),
        (999, 0),
    ]
    return make_documents_df(spark, texts), make_df(
        spark, labels, "doc_id long, quality int"
    )
