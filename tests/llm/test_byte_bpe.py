import base64
import random
import tracemalloc
from hashlib import sha256
from itertools import product
from pathlib import Path

import pytest
import tiktoken

from lapsewise.llm import queries
from lapsewise.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, PieceEncoder
from lapsewise.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    assert_adds_columns,
    make_documents_df,
    read_column_by_doc_id,
)
from tests.support import make_df, collect_tuples

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def load_ranks(name: str) -> dict[bytes, int]:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token)
        for length in range(2, 6)
        for token in product(b"ab", repeat=length)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate([b"a", b"b", *rng.sample(multibyte_tokens, 30)])
    }
    encoder = PieceEncoder(ranks)
    reference = make_tiktoken_encoding(ranks)
    for length in range(1, 80):
        piece = "".join(rng.choices("ab", k=length))
        assert encoder.encode(piece.encode()) == reference.encode_ordinary(piece)


def test_compatibility_checks_scale_linearly_with_piece_length():
    encoder = PieceEncoder(load_ranks(RANK_FILES[0]))
    check_counts = []
    for n_bytes in (2_000, 20_000):
        encoder._compatible.cache_clear()
        encoder.encode(bytes(random.Random(0).choices(b"aet", k=n_bytes)))
        check_counts.append(sum(encoder._compatible.cache_info()[:2]))
    assert check_counts[1] < 12 * check_counts[0]


def test_peak_memory_is_bounded_for_long_piece_with_many_matches_per_byte():
    ranks = load_ranks(RANK_FILES[0])
    dashes = "-" * 10_001
    encoder = PieceEncoder(ranks)
    tracemalloc.start()
    try:
        ids = encoder.encode(dashes.encode())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids == make_tiktoken_encoding(ranks).encode_ordinary(
        dashes
    ) and peak_bytes < 100 * len(dashes)


@pytest.mark.parametrize("name", RANK_FILES)
def test_encoding_matches_tiktoken_on_random_unicode(spark, name):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x250)), *"     \n'sdtl東京한🙂٣²  　​́"]
    texts = [
        "".join(rng.choices(alphabet[-40:] if length % 2 else alphabet, k=length))
        for length in range(300)
    ]
    codec = BytePairCodec.load(vocabulary_path(name))
    reference = make_tiktoken_encoding(load_ranks(name))
    for row in codec.decode(codec.encode(make_documents_df(spark, texts))).collect():
        assert (
            row.token_ids == reference.encode_ordinary(row.text)
            and row.decoded == row.text.encode()
        )


def test_unicode_letter_and_digit_classes_match_tiktoken(spark):
    """With these ranks, "(" merges with the next character if and only if pre-tokenization keeps them in one piece."""
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"(" + bytes([byte]) for byte in range(256)
    ]
    codec = BytePairCodec(
        b"\n".join(
            b"%b %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    reference = make_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens)}
    )
    words = [
        f" ({chr(code_point)}"
        for code_point in (*range(0xD800), *range(0xE000, 0x34000))
    ]
    texts = [
        "".join(words[start : start + 1_000]) for start in range(0, len(words), 1_000)
    ]
    encoded_rows = codec.encode(make_documents_df(spark, texts)).collect()
    assert [
        row.doc_id
        for row in encoded_rows
        if row.token_ids != reference.encode_ordinary(row.text)
    ] == []


def test_round_trip_digests_match_reference(spark, sample_dir):
    reference = make_tiktoken_encoding(load_ranks(RANK_FILES[0]))
    expected = []
    for doc_id, text in sorted(
        read_column_by_doc_id(sample_dir, "documents", "text").items()
    ):
        ids = reference.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(collect_tuples(queries.byte_pair_round_trip(spark, sample_dir)))
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    codec = BytePairCodec.load(vocabulary_path(RANK_FILES[0]))
    reference = make_tiktoken_encoding(load_ranks(RANK_FILES[0]))
    for row in assert_adds_columns(
        codec.decode(codec.encode(odd_docs)), odd_docs, ["token_ids", "decoded"]
    ):
        assert (
            row.token_ids == reference.encode_ordinary(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
    assert codec.decode(codec.encode(no_docs)).isEmpty()
    token_ids_df = make_df(
        spark,
        [(None,), ([64, 99_999],), ([-1],), ([None],), ([],), ([64],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in codec.decode(token_ids_df).collect()] == [
        None,
        None,
        None,
        None,
        b"",
        b"a",
    ]
