"""Test the transducer, BPE merges and codec against reference implementations and the `tokenizers` library."""

import random
import re
import sys
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from lapsewise.llm import queries
from lapsewise.llm.transducer import Transducer, compile_transducer
from lapsewise.llm.vocabularies import vocabulary_path
from lapsewise.llm.word_bpe import WordPairCodec, word_counts
from tests.llm.corpora import (
    assert_adds_columns,
    make_documents_df,
    prose,
    make_fuzz_texts,
    read_column_by_doc_id,
)
from tests.support import assert_rows_equal, get_executed_plan, make_df, collect_tuples


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(spark, path):
    return WordPairCodec.compile(
        path,
        make_documents_df(spark, [*map(prose, range(50)), *make_fuzz_texts(1, 500)]),
    )


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _make_transducer(output_dir, entries):
    (output_dir / "lexicon.arrow").write_bytes(compile_transducer(entries.items()))
    return Transducer(f"{output_dir}/lexicon.arrow")


@pytest.mark.parametrize("n_words", [0, 1, 400])
def test_transducer_matches_dictionary_and_is_minimal(tmp_path, n_words):
    rng = random.Random(n_words)
    words = [
        bytes(rng.choices(b"\x00ab\xc3", k=rng.randint(1, 7))) for _ in range(1_000)
    ]
    entries = {
        word: [sum(word[n : n + 3]) for n in range(0, len(word), 3)]
        for word in words[:n_words]
    }
    transducer = _make_transducer(tmp_path, entries)
    is_known, ids = transducer.look_up(pa.array([b"skipped", *words])[1:])
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries.get(word, []) for word in words]

    # Two prefixes need distinct states only if they differ in their suffixes or the IDs those suffixes emit.
    def state_signature(prefix):
        ids_by_suffix = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        n_emitted = len(commonprefix(list(ids_by_suffix.values())))
        return frozenset(
            (suffix, *ids[n_emitted:]) for suffix, ids in ids_by_suffix.items()
        )

    signatures = {
        state_signature(word[:end])
        for word in entries
        for end in range(1, len(word) + 1)
    }
    assert transducer.n_states == len(signatures) + len(["start", "final"])


def test_transducer_is_memory_mapped_without_copying(tmp_path):
    entries = {str(number).encode(): [number] for number in range(5_000)}
    allocated_before = pa.total_allocated_bytes()
    transducer = _make_transducer(tmp_path, entries)
    assert transducer.n_states > 500 and pa.total_allocated_bytes() <= allocated_before


def test_counts_words_across_corpus_and_compiles_frequent_words(spark, path):
    docs_df = make_documents_df(
        spark, ["The cat's THE 12", "the " * 20 + "cat", None, "dog " * 10]
    ).repartition(3)
    codec = WordPairCodec.compile(path, docs_df, one_in=5)
    counts = {b"the": 22, b"dog": 10, b"cat": 2, b"'s": 1, b"1": 1, b"2": 1}
    assert dict(collect_tuples(word_counts(docs_df, codec.definition))) == counts
    assert codec.lexicon().look_up(pa.array(counts))[0].tolist() == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_encode_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(0)
    long_words = [
        "".join(rng.choices("aaaehnst", k=length)) for length in [*range(40, 60), 5_000]
    ]
    texts = [
        *make_fuzz_texts(0, 8_000),
        *long_words,
        *("a" * n + " " + "-" * n for n in range(1, 70)),
        prose(99),
    ]
    encoded_df = codec.encode(make_documents_df(spark, texts))
    assert [
        row.text
        for row in encoded_df.collect()
        if row.token_ids != _ids(library, row.text)
    ] == []
    assert not re.search("Exchange|BatchEvalPython", get_executed_plan(encoded_df))


def test_only_dotted_capital_i_lowercases_to_two_characters():
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    assert (
        len(normalizers.Lowercase().normalize_str(characters.replace("İ", "")))
        == len(characters) - 1
    )


def test_edge_case_rows_with_fitted_and_empty_lexicons(
    path, library, odd_docs, no_docs
):
    for corpus_df in (odd_docs, no_docs):
        codec = WordPairCodec.compile(path, corpus_df)
        for row in assert_adds_columns(
            codec.round_trip(odd_docs), odd_docs, ["token_ids", "decoded"]
        ):
            assert row.token_ids == _ids(library, row.text)
            assert row.decoded == library.decode(
                row.token_ids, skip_special_tokens=False
            )
    assert codec.round_trip(no_docs).collect() == []


def test_saved_codec_encodes_stream_with_same_lexicon(spark, codec, library, tmp_path):
    codec.save(spark, f"{tmp_path}/codec.zip")
    loaded = WordPairCodec.load(spark, f"{tmp_path}/codec.zip")
    assert (
        loaded.lexicon_file != codec.lexicon_file
        and loaded.lexicon().n_states == codec.lexicon().n_states > 10
    )
    with pytest.raises(FileExistsError):
        codec.save(spark, f"{tmp_path}/codec.zip")

    texts = [prose(3), None, *make_fuzz_texts(4, 50)]
    docs_df = make_documents_df(spark, texts)
    docs_df.write.parquet(f"{tmp_path}/inbox")
    encoded_df = loaded.encode(
        spark.readStream.schema(docs_df.schema).parquet(f"{tmp_path}/inbox")
    )
    writer = encoded_df.select("text", "token_ids").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/encoded", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/encoded"),
        [(text, _ids(library, text)) for text in texts],
    )


def test_decode_skips_unknown_ids(spark, codec, library):
    ids = [None, [], [320, 49407, 5], [-1, 320, None, 10**6], [49408]]
    decoded_df = codec.decode(
        make_df(spark, list(enumerate(ids)), "n int, token_ids array<long>")
    ).drop("token_ids")
    expected = [
        None,
        "",
        library.decode(ids[2], skip_special_tokens=False),
        "a</w>",
        "",
    ]
    assert_rows_equal(decoded_df, list(enumerate(expected)))


def test_rejects_unsupported_tokenizer_type(no_docs):
    with pytest.raises(ValueError, match="tokenizer of words"):
        WordPairCodec.compile(vocabulary_path("byte_bpe_50k.json"), no_docs)


def test_job_digests_match_reference_tokenizer(spark, sample_dir, library):
    def reference_digests(text):
        ids = _ids(library, text)
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = Counter(
        (doc_id, *reference_digests(text))
        for doc_id, text in read_column_by_doc_id(
            sample_dir, "documents", "text"
        ).items()
    )
    assert (
        Counter(collect_tuples(queries.word_pair_round_trip(spark, sample_dir)))
        == expected
    )
