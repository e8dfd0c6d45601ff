"""Word-level byte-pair encoding (BPE) and decoding, accelerated by a compiled lexicon of frequent words.

Words are counted across the corpus. The frequent ones and their token ids are compiled into a `Transducer`, which each
executor memory-maps. All other words fall back to BPE merges, so the lexicon affects speed but never the token ids.
"""

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewise.llm.merges import WordMerger
from lapsewise.llm.ragged import concat_lists
from lapsewise.llm.transducer import Transducer, compile_transducer
from lapsewise.llm.word_splitting import PREPROCESSING_CONFIG, WordSplitter
from lapsewise.llm.workers import iter_block_slices, utf8_bytes, map_text_arrays
from lapsewise.sources.files import Location
from lapsewise.sources.scratch import materialize
from lapsewise.sources.shipping import ship_file, ship_library

MAX_LEXICON_WORD_BYTES = 48

_MAX_BLOCK_BYTES = 2**21


class _Vocabulary:
    """The word splitter, BPE merger and id-to-token table built from a tokenizer's JSON definition."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        for token in config["added_tokens"]:
            unsupported += [
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            ]
        if (
            config | PREPROCESSING_CONFIG != config
            or model["type"] != "BPE"
            or config["decoder"]
            or any(unsupported)
        ):
            raise ValueError(
                "this is not a plain lower-casing BPE tokenizer of words; see `word_splitting.STEPS`"
            )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.splitter = WordSplitter(tokenizer)
        self.merger = WordMerger(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self.tokens = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
            pa.string(),
        )


@lru_cache(maxsize=1)
def _load_vocabulary(definition: str) -> _Vocabulary:
    return _Vocabulary(definition)


def word_counts(docs: DataFrame, definition: str) -> DataFrame:
    """Return each normalised UTF-8 `word` in the corpus with its `count`, pre-aggregating before the shuffle."""
    ship_library(docs.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in (batch.columns for batch in batches):
            for block in iter_block_slices(
                pc.binary_length(texts).to_numpy(), _MAX_BLOCK_BYTES
            ):
                words, _ = _load_vocabulary(definition).splitter.split(texts[block])
                yield pa.record_batch(
                    pc.value_counts(words).flatten(), ["word", "count"]
                )

    partial_counts = docs.select(utf8_bytes().alias("text")).mapInArrow(
        count_words, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class WordPairCodec:
    """Encoder and decoder that match the `tokenizers` library for a BPE tokenizer with end-of-word suffixes.

    The tokenizer's truncation and padding settings are ignored. Neither encoding nor decoding shuffles. Duplicate rows
    and rows without an id get no special handling, other columns pass through unless an output column overwrites
    them, and empty input gives empty output.

    Attributes:
        definition: the tokenizer's JSON definition, which is serialised with the job.
        lexicon_file: the name of the compiled lexicon in `SparkFiles`.
    """

    definition: str
    lexicon_file: str

    @classmethod
    def compile(
        cls, path: str, docs: DataFrame, one_in: int = 500_000
    ) -> "WordPairCodec":
        """Read a tokenizer file and compile a lexicon of the words in `docs` with a frequency of at least 1 / `one_in`.

        This caps the lexicon at `one_in` words of up to `MAX_LEXICON_WORD_BYTES` each, regardless of corpus size.
        Words that occur only once are excluded from both the lexicon and the total word count.
        """
        definition = Path(path).read_text(encoding="utf-8")
        vocabulary = _load_vocabulary(definition)
        candidates = word_counts(docs, definition).filter(
            f"count > 1 AND length(word) <= {MAX_LEXICON_WORD_BYTES}"
        )
        counts = materialize(candidates, "word-counts")
        (n_words,) = counts.agg(F.sum("count")).first()
        frequent_words = (
            counts.filter(F.col("count") >= (n_words or 0) / one_in)
            .select("word")
            .toArrow()
        )

        words = frequent_words["word"].combine_chunks()
        entries = dict(
            zip(words.to_pylist(), vocabulary.merger.encode(words).to_pylist())
        )
        entries |= {
            word: [token_id] for word, token_id in vocabulary.splitter.added_ids.items()
        }
        return cls(
            definition,
            ship_file(
                docs.sparkSession,
                "lexicon",
                ".arrow",
                compile_transducer(entries.items()),
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tokenizer and lexicon to a new ZIP file, so later batch and streaming jobs skip the word count."""
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            archive.writestr("tokenizer.json", self.definition)
            archive.writestr(
                "lexicon.arrow", Path(SparkFiles.get(self.lexicon_file)).read_bytes()
            )
        Location(spark, path).write_bytes(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordPairCodec":
        """Load a codec written by `save` and distribute its lexicon to the executors."""
        with ZipFile(io.BytesIO(Location(spark, path).read_bytes())) as archive:
            lexicon_file = ship_file(
                spark, "lexicon", ".arrow", archive.read("lexicon.arrow")
            )
            return cls(archive.read("tokenizer.json").decode(), lexicon_file)

    def lexicon(self) -> Transducer:
        """Memory-map the local copy of the lexicon."""
        return Transducer(SparkFiles.get(self.lexicon_file))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids` for the full, untruncated text. Null or blank text gives an empty array.

        Special tokens are not inserted, but any that appear in the text are encoded. Merge ties go to the leftmost pair.
        """
        return map_text_arrays(
            docs,
            lambda texts: [self._encode(texts)],
            "token_ids array<int>",
            _MAX_BLOCK_BYTES,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add `decoded`, the tokens of `token_ids` joined by spaces. Null and unknown ids are skipped."""
        ship_library(encoded_df.sparkSession)

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return self._decode(ids)

        return encoded_df.withColumn(
            "decoded", decode_ids(F.col("token_ids").cast("array<int>"))
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run `encode` and `decode` in a single UDF, which needs one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.BinaryArray) -> list[pa.Array]:
            ids = self._encode(texts)
            return [ids, self._decode(ids)]

        return map_text_arrays(
            docs,
            encode_and_decode,
            "token_ids array<int>, decoded string",
            _MAX_BLOCK_BYTES,
        )

    def _encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        vocabulary = _load_vocabulary(self.definition)
        all_words, text_offsets = vocabulary.splitter.split(texts)
        words = all_words.dictionary_encode()
        in_lexicon, lexicon_ids = self.lexicon().look_up(words.dictionary)
        ids = pa.concat_arrays(
            [
                lexicon_ids,
                vocabulary.merger.encode(words.dictionary.filter(~in_lexicon)),
            ]
        )
        positions = np.where(
            in_lexicon,
            np.arange(len(in_lexicon)),
            len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
        )
        return concat_lists(ids.take(positions[words.indices.to_numpy()]), text_offsets)

    def _decode(self, ids: pa.ListArray) -> pa.StringArray:
        id_to_token = _load_vocabulary(self.definition).tokens
        flat_ids = ids.values.fill_null(-1).to_numpy()
        tokens = id_to_token.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(id_to_token)))
        )
        offsets = ids.offsets.to_numpy()
        offsets = offsets - np.searchsorted(
            pc.indices_nonzero(tokens.is_null()), offsets
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null(), mask=ids.is_null()),
            " ",
        )
