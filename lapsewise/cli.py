"""Command-line interface: convert CSV files, run a study or a streaming job, or run or list the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewise.models.classifier import DEFAULT_BOOSTING_PARAMS, Boosting, ChurnModel
from lapsewise.plans.preparation import quarantine_path
from lapsewise.plans.study import STAGES, Study
from lapsewise.plans.user_tables import UserTables
from lapsewise.queries import (
    evaluation,
    features,
    late_data,
    loading,
    models,
    observations,
    profiles,
    reports,
    sessions,
    streams,
    survival,
)
from lapsewise.rules import DEFAULT_RULES, StudyRules
from lapsewise.runtime import start_session
from lapsewise.sources.csv_by_header import convert_by_header, read_raw_csv_folder
from lapsewise.sources.layouts import MAX_KEYS_PER_FILE, KeyedLayout
from lapsewise.sources.record_cutting import MAX_RECORD_BYTES
from lapsewise.sources.scratch import resolve_checkpoint_root
from lapsewise.streaming import jobs, monitors
from lapsewise.streaming.inbox import COMPACT_EVERY

logger = logging.getLogger(__name__)

_QUERY_MODULES = (
    loading,
    sessions,
    observations,
    features,
    profiles,
    reports,
    evaluation,
    models,
    survival,
    late_data,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS = {
    "csv_ingest": jobs.csv_ingest,
    "sessionization": jobs.sessionization,
    "log_tagging": jobs.log_tagging,
    "session_features": jobs.session_features,
    "churn_scoring": jobs.churn_scoring,
    "activity_monitor": monitors.activity_monitor,
    "score_monitor": monitors.score_monitor,
}


def _create_spark_session(options: argparse.Namespace) -> SparkSession:
    spark_conf = (
        {"spark.checkpoint.dir": options.checkpoint_dir}
        if options.checkpoint_dir
        else {}
    )
    spark = start_session(options.master, spark_conf)
    logger.info("intermediate results go to %s", resolve_checkpoint_root(spark))
    return spark


def _run_study(options: argparse.Namespace) -> None:
    study = Study(
        _create_spark_session(options),
        options.input_dir,
        options.output_dir,
        from_csv=options.csv,
        rules=StudyRules.from_text(
            {name: getattr(options, name) for name in DEFAULT_RULES.as_text()}
        ),
        boosting=Boosting(
            options.learning_rate,
            options.trees,
            options.depth,
            tuned=not options.no_tuning,
        ),
        log_layout=KeyedLayout(
            options.max_users_per_file, whole_hot_keys=not options.split_hot_accounts
        ),
        cohort_size=options.cohort_size,
        strict=options.strict,
        with_late_rows=options.with_late_rows,
        multi_line=options.multi_line,
    )
    print("ran:", ", ".join(study.run(options.stage)) or "nothing, all is up to date")


def _convert(options: argparse.Namespace) -> None:
    records = read_raw_csv_folder(
        _create_spark_session(options),
        options.csv_dir,
        max_record_bytes=options.max_record_bytes,
    )
    quarantine_dir = quarantine_path(options.output_dir, "rejected_records")
    for table in convert_by_header(records, options.output_dir, quarantine_dir):
        print(
            f"{table.name}:",
            ", ".join(
                f"{column.stored_name} {column.stored_type}" for column in table.columns
            ),
        )


def _run_stream(options: argparse.Namespace) -> None:
    job = STREAMS[options.name]
    required = [
        name
        for name in ("sessions", "tagged_logs", "model")
        if name in inspect.signature(job).parameters
    ]
    if missing_flags := [
        f"--{name.replace('_', '-')}" for name in required if not getattr(options, name)
    ]:
        raise SystemExit(f"{options.name} needs {' and '.join(missing_flags)}")

    spark = _create_spark_session(options)
    inputs = {
        name: spark.read.parquet(getattr(options, name))
        for name in required
        if name != "model"
    }
    if "model" in required:
        inputs["model"] = ChurnModel.load(spark, options.model)
    compaction_kwargs = (
        {"compact_every": options.compact_every}
        if "compact_every" in inspect.signature(job).parameters
        else {}
    )
    job(spark, options.output_dir, **inputs, **compaction_kwargs).run(
        options.inbox, options.every
    )


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    if options.output_dir and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} stores no tables of its own; use --save to keep its result"
        )
    output_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    result_df = query(_create_spark_session(options), options.data_dir, **output_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows)


def _look_up(options: argparse.Namespace) -> None:
    listening_df = UserTables.open(
        _create_spark_session(options), options.store_dir
    ).session_listening(options.users)
    listening_df.orderBy("session_id").show(options.rows, truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    spark_parser.add_argument(
        "--checkpoint-dir",
        help="shared folder for intermediate results (spark.checkpoint.dir)",
    )

    parser = argparse.ArgumentParser(prog="lapsewise", description=__doc__)
    commands = parser.add_subparsers(required=True)

    study = commands.add_parser(
        "study", parents=[spark_parser], help="run the stages that are not up to date"
    )
    study.set_defaults(run=_run_study)
    study.add_argument("input_dir")
    study.add_argument("output_dir")
    study.add_argument(
        "--csv", action="store_true", help="the input tables are CSV files"
    )
    study.add_argument(
        "--multi-line", action="store_true", help="their quoted fields may span lines"
    )
    study.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    study.add_argument(
        "--strict", action="store_true", help="stop at rejected lines and invalid dates"
    )
    for name, default in DEFAULT_RULES.as_text().items():
        study.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=f"default: {default}"
        )
    study.add_argument("--max-users-per-file", type=int, default=MAX_KEYS_PER_FILE)
    study.add_argument(
        "--split-hot-accounts",
        action="store_true",
        help="let a very busy account's logs span files",
    )
    study.add_argument(
        "--learning-rate", type=float, default=DEFAULT_BOOSTING_PARAMS.learning_rate
    )
    study.add_argument("--trees", type=int, default=DEFAULT_BOOSTING_PARAMS.max_iter)
    study.add_argument("--depth", type=int, default=DEFAULT_BOOSTING_PARAMS.max_depth)
    study.add_argument(
        "--no-tuning",
        action="store_true",
        help="take --trees and --depth as they are, not as bounds",
    )
    study.add_argument(
        "--with-late-rows",
        action="store_true",
        help="also read late_transactions and late_logs",
    )
    study.add_argument(
        "--cohort-size",
        type=int,
        help="train on this many random users, for a quick trial",
    )

    convert = commands.add_parser(
        "convert",
        parents=[spark_parser],
        help="convert CSV files of any tables by their headers",
    )
    convert.set_defaults(run=_convert)
    convert.add_argument(
        "csv_dir", help="holds a file or a folder of files for each table"
    )
    convert.add_argument("output_dir")
    convert.add_argument(
        "--max-record-bytes",
        type=int,
        default=MAX_RECORD_BYTES,
        help="of a record of several lines",
    )

    stream = commands.add_parser(
        "stream", parents=[spark_parser], help="process the files that land in a folder"
    )
    stream.set_defaults(run=_run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument("output_dir")
    stream.add_argument(
        "--every",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    stream.add_argument(
        "--compact-every",
        type=int,
        default=COMPACT_EVERY,
        help="in batches; 0 is never",
    )
    stream.add_argument(
        "--sessions", help="a stored sessions table, for the jobs that need one"
    )
    stream.add_argument(
        "--tagged-logs", help="the stored tagged logs, for churn_scoring"
    )
    stream.add_argument("--model", help="a stored model, for churn_scoring")

    query = commands.add_parser(
        "query", parents=[spark_parser], help="run one ready-made query"
    )
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output-dir", help="where a query that stores tables keeps them"
    )
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder, in place of showing it",
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    lookup = commands.add_parser(
        "lookup",
        parents=[spark_parser],
        help="show the sessions and listening of some users",
    )
    lookup.set_defaults(run=_look_up)
    lookup.add_argument(
        "store_dir", help="the output folder of the query user_table_store"
    )
    lookup.add_argument("users", nargs="+")
    lookup.add_argument(
        "--rows", type=int, default=100, help="how many sessions to show"
    )

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)
