import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapsewise.llm import perfect_hash, queries, word_table
from lapsewise.llm.token_store import TokenStore
from lapsewise.llm.vocabularies import TextEncoder, vocabulary_path
from lapsewise.llm.word_table import WordTable
from tests.llm.corpora import EDGE_CASE_ROWS, read_column_by_doc_id
from tests.support import make_df, collect_tuples

WORD_TOKENIZER = "word_bpe_49k.json"


def reference_token_ids(texts, name=WORD_TOKENIZER, end_id=1) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 4, 7, 100, 50_000])
def test_hash_is_perfect_and_minimal(n_keys):
    fingerprints = perfect_hash.compute_fingerprints(np.arange(n_keys) * 1_000 - 5_000)
    pilots = perfect_hash.find_pilots(fingerprints)[
        perfect_hash.assign_buckets(fingerprints, n_keys)
    ]
    assert sorted(perfect_hash.slots(fingerprints, pilots, n_keys)) == list(
        range(n_keys)
    )


def test_word_table_encodes_correctly_under_collisions_and_eviction(monkeypatch):
    monkeypatch.setattr(word_table, "_SLOT_BITS", 3)
    monkeypatch.setattr(word_table, "_POOL_IDS", 200)
    rng, table = random.Random(0), WordTable(list)
    for n in range(300):
        texts = [
            b"".join(rng.choices([b"a", b" ", b"\0", b"!", b"b" * 11], k=n % 50))
            for _ in range(n % 4)
        ]
        assert [bytes(ids.tolist()) for ids in table.encode(texts)] == texts


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x180)),
        *"   ..,!'sΣJ\u030c\u0301\u2003東",
        "<|endoftext|>",
    ]
    texts = [
        "".join(
            rng.choices(
                fragments[-20:] + ["Word"] * 5 if n % 2 else fragments, k=n % 40
            )
        )
        for n in range(4_000)
    ]
    packed = TextEncoder.load(vocabulary_path(WORD_TOKENIZER), 1, by_word=True).encode(
        list(map(str.encode, texts))
    )
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in packed
    ] == reference_token_ids(texts)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = vocabulary_path("byte_bpe_50k.json")
    texts = ["Two  words\n", ""]
    with pytest.raises(ValueError, match="keeps white space"):
        TextEncoder.load(path, 1, by_word=True)
    packed = TextEncoder.load(path, 70_000).encode([text.encode() for text in texts])
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in packed
    ] == reference_token_ids(texts, "byte_bpe_50k.json", 70_000)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
def test_stored_ids_match_reference_tokenizer(spark, request, tables, as_if_large):
    data_dir = request.getfixturevalue(tables)
    doc_ids, texts = zip(
        *sorted(read_column_by_doc_id(data_dir, "documents", "text").items())
    )
    expected, offset = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert (
        sorted(collect_tuples(queries.token_store_checksums(spark, data_dir)))
        == expected
    )


def test_edge_case_rows(spark, odd_docs, no_docs, tmp_path, as_if_large):
    encoder = TextEncoder.load(vocabulary_path(WORD_TOKENIZER), 1, by_word=True)
    store_dir = tmp_path / "my store"
    TokenStore.write(odd_docs, str(store_dir), encoder)
    store = TokenStore.open(spark, str(store_dir))
    expected_ids = reference_token_ids(row[1] for row in EDGE_CASE_ROWS)
    stored_ids = np.concatenate(
        [np.fromfile(store_dir / name, "<u2") for name, size in store.shards if size]
    )
    assert len(store.shards) > 1 and len(stored_ids) == sum(map(len, expected_ids))

    lookup_rows = store.lookup(odd_docs).collect()
    assert Counter(row.doc_id for row in lookup_rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS if row[0] is not None
    )
    for doc_id, offset, ids in lookup_rows:
        assert ids in [
            row_ids
            for row, row_ids in zip(EDGE_CASE_ROWS, expected_ids)
            if row[0] == doc_id
        ]
        assert (
            ids
            == store.get(doc_id).tolist()
            == stored_ids[offset : offset + len(ids)].tolist()
        )

    assert all(store.get(missing_id) is None for missing_id in range(100, 200))
    assert store.lookup(
        make_df(spark, [(missing_id,) for missing_id in range(100, 200)], "doc_id long")
    ).isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(odd_docs, str(store_dir), encoder)
    empty_store = TokenStore.write(no_docs, str(tmp_path / "empty"), encoder)
    assert empty_store.get(1) is None and empty_store.lookup(odd_docs).isEmpty()
