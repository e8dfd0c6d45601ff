"""Predefined corpus jobs. Each takes a SparkSession and a directory containing `documents` and, for training, `labels`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.alignment import TokenAligner, count_token_links, with_link_support
from lapsewise.llm.byte_bpe import BytePairCodec
from lapsewise.llm.byte_tokenizers import ByteTokenizer
from lapsewise.llm.chat import ChatTemplate, events_from_turns, format_chats
from lapsewise.llm.exact_dedup import ExactDeduplicator
from lapsewise.llm.licenses import LicenseIndex
from lapsewise.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from lapsewise.llm.quality_classifier import QualityClassifier
from lapsewise.llm.quality_rules import NGramModel, QualityRules
from lapsewise.llm.rows import unused_column_name
from lapsewise.llm.simhash import SimHash
from lapsewise.llm.token_store import TokenStore
from lapsewise.llm.toxicity import ToxicityModel
from lapsewise.llm.vocabularies import TextEncoder, vocabulary_path
from lapsewise.llm.whitening import DistinctVectors, Whitening
from lapsewise.llm.word_bpe import WordPairCodec
from lapsewise.llm.workers import SMALL_BATCH_CONF
from lapsewise.runtime import settings
from lapsewise.sources.scratch import materialize, resolve_output_dir
from lapsewise.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

# Predicates selecting the documents that each model holds out of training for evaluation.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIX_OPTIONS = {"total_share": 1.5, "max_repeats": 2.0}

END_OF_DOCUMENT_ID = 1

WHITENED_COMPONENTS = 32

# Quantize an embedding to steps of 1/64 and add a large offset. Non-finite or out-of-range elements become null.
_QUANTIZED_EMBEDDING_SQL = "transform(embedding, c -> if(abs(double(c)) < 1e17, floor(64 * double(c)) + 1000000, NULL))"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(
    spark: SparkSession, data_dir: str, held_out: str = "false"
) -> DataFrame:
    """Read the available `quality` and `toxic` labels, excluding rows that match the `held_out` predicate."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~F.expr(held_out))


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    return QualityClassifier.fit(
        read_documents(spark, data_dir), read_labels(spark, data_dir, QUALITY_HELD_OUT)
    )


def with_bpe_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add BPE `token_ids`, the token count, and SHA-256 digests of the ids in decimal and of the decoded text."""
    codec = BytePairCodec.load(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    temp_names = {
        name: unused_column_name(docs, "decoded")
        for name in docs.columns
        if name.lower() == "decoded"
    }
    encoded = (
        codec.round_trip(docs.withColumnsRenamed(temp_names))
        .withColumns(summary_columns)
        .drop("decoded")
    )
    return encoded.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def _prediction_columns(held_out: str, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", F.expr(held_out).alias("held_out"), "score", predicted]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon trained on three quarters of the labels."""
    docs = read_documents(spark, data_dir)
    scored = ToxicityModel.fit(
        docs, read_labels(spark, data_dir, TOXICITY_HELD_OUT)
    ).score(docs)
    return scored.select(
        *_prediction_columns(TOXICITY_HELD_OUT, TOXICITY_THRESHOLD),
        F.size("hits").alias("n_hits"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of 150% of the corpus, using each at most twice."""
    sizes = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        ),
        "sizes",
    )
    mixed = mix_sources(
        sizes,
        assign_cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE),
        size=F.col("size"),
        **MIX_OPTIONS,
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return SimHash().groups(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected based on length, repetition and an n-gram quality model."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    evaluated = QualityRules().apply(
        docs, NGramModel.fit(docs, read_labels(spark, data_dir))
    )
    return evaluated.select(
        *(name for name in evaluated.columns if name not in ("text", "score")), "score"
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify the document to keep in each exact-duplicate group. Reruns with the same `output_dir` read only new files."""
    deduplicator = ExactDeduplicator(
        spark, table_path(data_dir, "documents"), resolve_output_dir(spark, output_dir)
    )
    return deduplicator.catch_up().groups().drop("locator")


def token_store_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token ids, then look up every document in the index and return its checksum."""
    docs = read_documents(spark, data_dir)
    encoder = TextEncoder.load(
        vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    stored = TokenStore.write(
        docs, resolve_output_dir(spark, output_dir), encoder
    ).lookup(docs, packed=True)
    return stored.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a classifier trained on two thirds of the labels."""
    scored = quality_classifier(spark, data_dir).score(read_documents(spark, data_dir))
    return scored.select(*_prediction_columns(QUALITY_HELD_OUT, QUALITY_THRESHOLD))


def chat_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the `conversations` table as training text, with the spans of the assistant messages."""
    turns = spark.read.parquet(table_path(data_dir, "conversations"))
    return format_chats(
        events_from_turns(turns), ChatTemplate(), messages_per_part=None
    )


def chat_log_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the current branch of each conversation in the `chat_events` log as training text."""
    return format_chats(
        spark.read.parquet(table_path(data_dir, "chat_events")), ChatTemplate()
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document mentions or quotes."""
    docs = read_documents(spark, data_dir)
    label_columns = (
        F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")
    )
    scanned = LicenseIndex.fit(docs).scan(docs)
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        *label_columns,
        "score",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with BPE, and return digests of the token ids and the decoded text."""
    encoded = with_bpe_round_trip(read_documents(spark, data_dir), tokenizer_dir)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Whiten the quantized `embeddings` and return one row per valid vector and leading component.

    `deviation` is the exact squared distance from the mean, multiplied by `n` squared. It is null on 64-bit overflow.
    """
    quantized = spark.read.parquet(table_path(data_dir, "embeddings")).selectExpr(
        "vec_id", f"{_QUANTIZED_EMBEDDING_SQL} AS x"
    )
    vectors = DistinctVectors.of(quantized, "x")
    model = Whitening.fit(vectors, n_components)
    whitened = model.whiten(vectors)
    n = F.lit(model.moments.n).cast("long")

    # Compute n * x - sum(x), subtracting the integer part of the mean first to avoid intermediate overflow.
    quotients, remainders = (
        F.lit([divmod(total, model.moments.n)[i] for total in model.moments.sums])
        for i in (0, 1)
    )
    scaled = F.zip_with(
        "x",
        quotients.cast("array<long>"),
        lambda x, quotient: F.try_multiply(F.try_subtract(x, quotient), n),
    )
    centered = F.zip_with(
        scaled,
        remainders.cast("array<long>"),
        lambda x, remainder: F.try_subtract(x, remainder),
    )
    deviation = F.aggregate(
        centered,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )

    joined = whitened.join_back(
        quantized.withColumn("deviation", deviation), "x", "whitened"
    )
    return joined.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("index")]
        .alias("explained"),
        F.lit(whitened.moments().identity_error).alias("identity_error"),
    )


def word_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document using a lexicon of frequent corpus words, and return digests of both results."""
    docs = read_documents(spark, data_dir)
    codec = WordPairCodec.compile(
        vocabulary_path("word_bpe_49k.json", tokenizer_dir), docs
    )
    return codec.round_trip(docs).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(token_ids::array<string>, ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links against corpus-wide counts."""
    vocab_files = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    aligner = TokenAligner(
        *(
            ByteTokenizer.load(vocabulary_path(name, tokenizer_dir))
            for name in vocab_files
        )
    )
    count_columns = ("n_a", "n_b", "n_groups")
    aligned = aligner.align(
        read_documents(spark, data_dir), [*count_columns, "links", "groups"]
    )
    with settings(spark, SMALL_BATCH_CONF):
        links_df = materialize(
            aligned.select(
                "doc_id", *count_columns, "links", F.sha2("groups", 256).alias("digest")
            ),
            "links",
        )
        scored = with_link_support(links_df, count_token_links(links_df)).selectExpr(
            "doc_id",
            *count_columns,
            "bigint(size(links)) AS n_links",
            "n_best",
            "count_sum",
            "if(n_groups > 0, digest, '') AS groups_sha256",
        )
        return materialize(scored, "alignment")
