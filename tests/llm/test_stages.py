import pytest
from pyspark.sql import functions as F

from lapsewise.llm.stages import run_stages
from tests.llm.corpora import write_corpus
from tests.support import collect_tuples

ROWS = [(i, f"text {i}", "web") for i in range(6)]


def keep_even(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 0")


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def break_down(spark, docs, data_dir):
    return docs.withColumn(
        "text", F.expr("if(doc_id = 4, raise_error('stopped here'), text)")
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_corpus(tmp_path, ROWS)
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped here"):
        run_stages(
            spark, [("even", keep_even), ("loud", break_down)], data_dir, output_dir
        )
    spark.range(3).write.mode("append").parquet(f"{output_dir}/loud.parquet")

    resumed_df = run_stages(
        spark, [("even", break_down), ("loud", shout)], data_dir, output_dir
    )
    assert sorted(collect_tuples(resumed_df)) == [
        (i, f"TEXT {i}", "web") for i in (0, 2, 4)
    ]
    assert spark.read.parquet(f"{output_dir}/loud.parquet").count() == 3


def test_rejects_stale_output_when_input_or_upstream_stages_change(spark, tmp_path):
    data_dir = write_corpus(tmp_path, ROWS)
    output_dir = str(tmp_path / "out")
    run_stages(spark, [("loud", shout)], data_dir, output_dir)
    with pytest.raises(ValueError, match="other rows"):
        run_stages(spark, [("even", keep_even), ("loud", shout)], data_dir, output_dir)
    with pytest.raises(ValueError, match="other rows"):
        run_stages(
            spark, [("loud", shout)], write_corpus(tmp_path, ROWS[:2]), output_dir
        )
