"""Convert raw documents to token ids: filter by quality, deduplicate, mix sources, and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last return
rows of their input with every column unchanged, regardless of its name. Empty input gives empty output, null text is
treated as empty, and texts are never truncated. Usage: `corpus_pipeline.py DATA_DIR OUTPUT_DIR`.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import queries
from lapsewise.llm.exact_dedup import drop_exact_duplicates
from lapsewise.llm.mixing import assign_cyclic_weights, build_mixed_corpus
from lapsewise.llm.rows import unused_column_name
from lapsewise.llm.simhash import SimHash
from lapsewise.llm.stages import run_stages
from lapsewise.runtime import start_session
from lapsewise.sources.scratch import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows below the quality threshold, including null and blank texts. Duplicate rows get the same outcome."""
    score_col = unused_column_name(docs, "quality")
    scored_df = queries.quality_classifier(spark, sf_dir).score(docs, score_col)
    return scored_df.filter(F.col(score_col) >= queries.QUALITY_THRESHOLD).drop(
        score_col
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping exactly one row with the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, radius: int = SimHash.radius
) -> DataFrame:
    """Drop near-duplicates, keeping exactly one row per SimHash group: the one with the lowest id (nulls last)."""
    return SimHash(radius=radius).deduplicate(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Duplicate rows get the same outcome."""
    return build_mixed_corpus(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE),
        **queries.MIX_OPTIONS,
    )


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and their digests, overwriting columns with the same names."""
    return queries.with_bpe_round_trip(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", encode_byte_pairs),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    radius: int | None = None,
) -> DataFrame:
    """Run all stages on `documents`, write each result to a new Parquet table, and return the final one.

    Passing the `output_dir` of an interrupted run resumes it, skipping completed stages. `radius` overrides the
    maximum Hamming distance between near-duplicates. The default of two bits only catches very small edits.
    """
    custom_stage = (
        f"simhash_radius_{radius}",
        partial(remove_near_copies, radius=radius),
    )
    stages = [
        custom_stage if radius is not None and stage[1] is remove_near_copies else stage
        for stage in STAGES
    ]
    return run_stages(spark, stages, sf_dir, resolve_output_dir(spark, output_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets a table for each stage"
    )
    parser.add_argument(
        "--radius",
        type=int,
        help="the bits by which the fingerprints of near copies may differ",
    )
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir, arguments.output_dir, arguments.radius)
