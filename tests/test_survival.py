import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from lapsewise.sources.tables import read_table
from lapsewise.survival.cox import fit_proportional_hazards
from tests.support import assert_rows_equal, day, collect_tuples

PREDICTIONS_SCHEMA = "horizon_days long, risk double, event long, duration long"


@pytest.mark.parametrize(
    "covariates",
    [
        {"x": "id % 2", "constant": "1"},
        {"x": "id % 2", "twice x": "2 * (id % 2)"},
        {"separating": "id < 10"},
    ],
    ids=lambda covariates: list(covariates)[-1],
)
def test_cox_coefficients_are_null_without_unique_likelihood_maximum(spark, covariates):
    survival_df = spark.range(20).selectExpr(
        "id", "1 AS event", "double(id) AS duration"
    )
    coefficients_df = fit_proportional_hazards(
        survival_df, {name: F.expr(sql) for name, sql in covariates.items()}
    )
    assert_rows_equal(
        coefficients_df, [(name, None, None, 20, 20) for name in covariates]
    )
