"""Run one of the built-in corpus jobs and write its result as Parquet."""

import argparse

from lapsewise.llm import queries
from lapsewise.runtime import start_session

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.license_findings,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.source_mix,
        queries.chat_training_text,
        queries.chat_log_training_text,
        queries.byte_pair_round_trip,
        queries.word_pair_round_trip,
        queries.tokenizer_alignment,
        queries.token_store_checksums,
        queries.whitened_embeddings,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="lapsewise.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir",
        help="the folder with the tables: documents, labels, conversations or embeddings",
    )
    parser.add_argument("result_dir", help="a new folder")
    options = parser.parse_args(argv)
    JOBS[options.job](start_session(), options.data_dir).write.parquet(
        options.result_dir
    )


if __name__ == "__main__":
    main()
