"""Run the study as a resumable pipeline of stages that exchange data through stored tables."""

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from lapsewise.models.classifier import DEFAULT_BOOSTING_PARAMS, Boosting
from lapsewise.operators.frames import union_by_name
from lapsewise.plans import modelling, preparation
from lapsewise.plans.modelling import (
    BASELINE_FOLDS,
    BASELINE_SUMMARY,
    IMPORTANCES,
    MODEL_FOLDS,
    MODEL_SUMMARY,
    SCORES,
)
from lapsewise.plans.preparation import SESSIONS, TAGGED_LOGS, TRAINING_TABLE
from lapsewise.rules import DEFAULT_RULES, StudyRules
from lapsewise.sources.csv_parts import csv_path
from lapsewise.sources.files import Location, fingerprint
from lapsewise.sources.layouts import DEFAULT_LAYOUT, KeyedLayout
from lapsewise.sources.schemas import CSV_TABLE_SCHEMAS
from lapsewise.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

_MANIFEST_FILE = "_FINISHED.json"
_LATE_TABLES = {"user_transactions": "late_transactions", "user_logs": "late_logs"}


class UnfinishedTableError(RuntimeError):
    """Raised when a table is read before the stage that writes it has finished."""


class StaleTableError(RuntimeError):
    """Raised when a table's inputs or rules have changed since it was built."""


def _read_manifest(spark: SparkSession, folder: str, table: str) -> dict:
    """Read a table's manifest (`build` id, `upstream` build ids, raw inputs and settings), or {} if it has none."""
    manifest_file = Location(spark, table_path(folder, table)) / _MANIFEST_FILE
    return manifest_file.read_json() if manifest_file.exists() else {}


def read_finished_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a stage's output table from `folder`, after checking that it is complete and its sources are unchanged.

    The check reads only manifests and file listings. Raw inputs that no longer exist are treated as unchanged.
    """
    path = table_path(folder, table)
    pending = [_read_manifest(spark, folder, table)]
    visited = set()
    if not pending[0]:
        raise UnfinishedTableError(
            f"{path} is not finished; run the stage that writes it"
        )
    cached_fingerprint = cache(partial(fingerprint, spark))
    while pending:
        manifest = pending.pop()
        if "build" not in manifest:
            raise StaleTableError(
                f"{path} does not say what it was built from; run the study again"
            )
        upstream = {
            name: _read_manifest(spark, folder, name) for name in manifest["upstream"]
        }
        changed = [
            name
            for name, build_id in manifest["upstream"].items()
            if upstream[name].get("build") != build_id
        ]
        input_paths = manifest["input_paths"]
        if (
            input_paths
            and all(Location(spark, file).exists() for file in input_paths)
            and cached_fingerprint(tuple(input_paths)) != manifest["inputs"]
        ):
            changed += input_paths
        if changed:
            raise StaleTableError(
                f"{path} was built before {' or '.join(changed)} changed; run the study again"
            )
        pending += [
            upstream_manifest
            for name, upstream_manifest in upstream.items()
            if name not in visited
        ]
        visited.update(upstream)
    return spark.read.parquet(path)


def read_stored_rules(spark: SparkSession, folder: str) -> StudyRules | None:
    """Return the rules used to build the sessions table in `folder`, or None if it has no manifest."""
    manifest = _read_manifest(spark, folder, SESSIONS)
    return StudyRules.from_text(manifest["rules"]) if manifest else None


@dataclass(frozen=True)
class Study:
    """A study pipeline that reads tables from `input_dir` and writes its results to `output_dir`.

    On completion, a stage writes a manifest of its inputs and settings into each of its output tables.
    Overwriting a table also deletes its manifest, so a partially written table is never treated as complete,
    and a stage reruns if and only if its output is missing, incomplete or stale. Until it has rerun, reading
    its tables or any downstream table raises an error.

    Attributes:
        from_csv: read `<table>.csv` through the 'convert' stage instead of reading `<table>.parquet`.
        multi_line: allow quoted fields in the CSV files to span lines.
        cohort_size: train on a random sample of this many users, for a quick trial run.
        strict: fail on malformed CSV lines and invalid dates instead of only reporting them.
        with_late_rows: union the late-arriving rows in `input_dir` with the transactions and logs.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    from_csv: bool = False
    rules: StudyRules = DEFAULT_RULES
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS
    log_layout: KeyedLayout = DEFAULT_LAYOUT
    cohort_size: int | None = None
    strict: bool = False
    with_late_rows: bool = False
    multi_line: bool = False

    @property
    def stages(self) -> list[str]:
        """The names of this study's stages, in execution order."""
        return [name for name in STAGES if self.from_csv or name != "convert"]

    def run(self, stages: Iterable[str] | None = None) -> list[str]:
        """Run the given stages (default: all) in order and return those not skipped. A failure aborts the run."""
        requested = set(self.stages if stages is None else stages)
        if unknown := requested - set(self.stages):
            raise ValueError(
                f"unknown stages {sorted(unknown)}; choose from {self.stages}"
            )
        return [
            name
            for name in self.stages
            if name in requested and self._bring_up_to_date(name)
        ]

    def read(self, table: str) -> DataFrame:
        """Read an input table or the output of a completed stage."""
        if self._is_input(table):
            df = read_table(self.spark, self.input_dir, table)
        else:
            df = read_finished_table(self.spark, self.output_dir, table)
        late_dfs = (
            read_table(self.spark, self.input_dir, name).drop("batch_no")
            for name in self._late_tables([table])
        )
        return union_by_name([df, *late_dfs])

    def _late_tables(self, tables: Iterable[str]) -> list[str]:
        return [
            _LATE_TABLES[table]
            for table in tables
            if self.with_late_rows and table in _LATE_TABLES
        ]

    def _is_input(self, table: str) -> bool:
        return table in CSV_TABLE_SCHEMAS and not self.from_csv

    def _origin(self, stage: "Stage") -> dict:
        """Return a stage's current lineage: input paths and fingerprint, upstream build ids and settings."""
        raw_tables = [
            *filter(self._is_input, stage.reads),
            *self._late_tables(stage.reads),
        ]
        csv_paths = (
            []
            if stage.reads
            else [csv_path(self.input_dir, table) for table in CSV_TABLE_SCHEMAS]
        )
        paths = [
            *csv_paths,
            *(table_path(self.input_dir, table) for table in raw_tables),
        ]
        paths = [Location(self.spark, path).qualified() for path in paths]
        upstream_tables = [table for table in stage.reads if table not in raw_tables]
        return {
            "input_paths": paths,
            "inputs": fingerprint(self.spark, paths) if paths else None,
            "upstream": {
                table: _read_manifest(self.spark, self.output_dir, table)["build"]
                for table in upstream_tables
            },
            **{
                key: (
                    self.rules.as_text() if key == "rules" else repr(getattr(self, key))
                )
                for key in stage.settings
            },
        }

    def _bring_up_to_date(self, name: str) -> bool:
        stage = STAGES[name]
        inputs = [self.read(table) for table in stage.reads]
        lineage = self._origin(stage)
        if (
            SESSIONS in stage.reads
            and "rules" in lineage
            and read_stored_rules(self.spark, self.output_dir) != self.rules
        ):
            raise StaleTableError(
                f"the sessions in {self.output_dir} follow other rules; run their stage first"
            )

        manifests = [
            _read_manifest(self.spark, self.output_dir, table) for table in stage.writes
        ]
        if all(manifest | lineage == manifest for manifest in manifests):
            logger.info("%s: up to date", name)
            return False
        logger.info("%s: running", name)
        stage.job(self, *inputs)
        manifest = lineage | {"build": uuid.uuid4().hex}
        for table in stage.writes:
            (
                Location(self.spark, table_path(self.output_dir, table))
                / _MANIFEST_FILE
            ).write_json(manifest)
        return True


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. `job` takes the study and the `reads` tables; `settings` names the study fields it depends on."""

    job: Callable[..., None]
    reads: tuple[str, ...]
    writes: tuple[str, ...]
    settings: tuple[str, ...] = ()


def _run_convert_stage(study: Study) -> None:
    preparation.convert_csv_tables(
        study.spark, study.input_dir, study.output_dir, study.strict, study.multi_line
    )


def _sessions(study: Study, transactions: DataFrame) -> None:
    preparation.store_sessions(
        transactions, study.output_dir, study.rules, study.strict
    )


def _run_logs_stage(study: Study, logs: DataFrame, sessions: DataFrame) -> None:
    preparation.store_tagged_logs(
        logs, sessions, study.output_dir, study.log_layout, study.strict
    )


def _run_training_stage(
    study: Study, sessions: DataFrame, tagged_logs: DataFrame, members: DataFrame
) -> None:
    preparation.store_training_table(
        sessions, tagged_logs, members, study.output_dir, study.rules, study.cohort_size
    )


def _run_baseline_stage(study: Study, table: DataFrame) -> None:
    modelling.store_baseline_backtest(table, study.output_dir)


def _run_backtest_stage(study: Study, table: DataFrame) -> None:
    modelling.store_model_backtest(table, study.output_dir, study.boosting)


def _run_score_stage(
    study: Study, table: DataFrame, sessions: DataFrame, tagged_logs: DataFrame
) -> None:
    model = modelling.store_model(table, study.output_dir, study.boosting)
    modelling.store_subscriber_scores(
        model, sessions, tagged_logs, study.output_dir, study.rules
    )


STAGES = {
    "convert": Stage(
        _run_convert_stage, (), tuple(CSV_TABLE_SCHEMAS), ("strict", "multi_line")
    ),
    "sessions": Stage(
        _sessions, ("user_transactions",), (SESSIONS,), ("rules", "strict")
    ),
    "logs": Stage(
        _run_logs_stage,
        ("user_logs", SESSIONS),
        (TAGGED_LOGS,),
        ("log_layout", "strict"),
    ),
    "training": Stage(
        _run_training_stage,
        (SESSIONS, TAGGED_LOGS, "members"),
        (TRAINING_TABLE,),
        ("rules", "cohort_size"),
    ),
    "baseline": Stage(
        _run_baseline_stage, (TRAINING_TABLE,), (BASELINE_FOLDS, BASELINE_SUMMARY)
    ),
    "backtest": Stage(
        _run_backtest_stage,
        (TRAINING_TABLE,),
        (MODEL_FOLDS, MODEL_SUMMARY, IMPORTANCES),
        ("boosting",),
    ),
    "score": Stage(
        _run_score_stage,
        (TRAINING_TABLE, SESSIONS, TAGGED_LOGS),
        (SCORES,),
        ("boosting", "rules"),
    ),
}
