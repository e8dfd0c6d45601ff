"""Tests for queries that read a study persisted with caller-supplied rules."""

import shutil
from dataclasses import replace
from datetime import date

import pytest

from lapsewise.models.classifier import Boosting
from lapsewise.plans.study import read_finished_table
from lapsewise.sources.files import Location, fingerprint
from tests.support import measuring, collect_tuples

FAST_BOOSTING = Boosting(max_iter=2, max_depth=2, tuned=False)


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("study"))


def test_input_with_many_directories_is_fingerprinted_once_in_few_tasks(
    spark, tmp_path
):
    n_files = 40 + 4 * spark.sparkContext.defaultParallelism
    input_paths = [f"{tmp_path}/delivery"]
    for i in range(n_files):
        (tmp_path / "delivery" / str(i)).mkdir(parents=True)
        (tmp_path / "delivery" / str(i) / "t.csv").write_text("id\n")
    source_manifest = {
        "build": "1",
        "upstream": {},
        "input_paths": input_paths,
        "inputs": fingerprint(spark, input_paths),
    }
    joined_manifest = {
        "build": "2",
        "upstream": {"left": "1", "right": "1"},
        "input_paths": [],
        "inputs": None,
    }
    for name, manifest in {
        "left": source_manifest,
        "right": source_manifest,
        "joined": joined_manifest,
    }.items():
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
        Location(spark, f"{tmp_path}/{name}.parquet/_FINISHED.json").write_json(
            manifest
        )
    with measuring(spark) as metrics:
        read_finished_table(spark, str(tmp_path), "joined")
    assert metrics["read"] == n_files and metrics["tasks"] < n_files
