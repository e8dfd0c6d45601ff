import pytest

from lapsewise.cli import main
from lapsewise.plans.study import STAGES
from lapsewise.queries import inputs_sql
from lapsewise.queries.inputs import load_sessions
from lapsewise.sources.tables import read_table
from tests.support import assert_matches_sql


def test_stream_processes_each_file_exactly_once(spark, sample_dir, tmp_path):
    load_sessions(spark, sample_dir).write.parquet(f"{tmp_path}/sessions")
    read_table(spark, sample_dir, "user_logs").write.parquet(f"{tmp_path}/inbox")
    command = ["stream", "log_tagging", f"{tmp_path}/inbox", f"{tmp_path}/job"]
    with pytest.raises(SystemExit, match="needs --sessions"):
        main(command)
    for _ in range(2):
        main([*command, "--sessions", f"{tmp_path}/sessions"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/job/tagged_logs"),
        inputs_sql.TAGGED_LOGS,
        sample_dir,
    )
