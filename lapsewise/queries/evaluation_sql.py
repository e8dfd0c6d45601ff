"""DuckDB reference SQL for the exact queries in `evaluation`."""

from lapsewise.queries.inputs_sql import MONTHLY_OBSERVATIONS


def round_half_even_sql(expr: str) -> str:
    """Return SQL that rounds `expr` half-to-even to four decimals, tolerating floating-point error in ties."""
    return f"round_even(round(({expr}) * 10000, 8), 0) / 10000"


FOLD_ROLES = f"""
WITH observations AS ({MONTHLY_OBSERVATIONS}),
cutoffs AS (SELECT DISTINCT observation_date AS cutoff_date FROM observations ORDER BY 1 DESC LIMIT 5 OFFSET 1)
SELECT cutoff_date, session_id, observation_date, dense_rank() OVER (ORDER BY cutoff_date) AS fold,
       CASE WHEN observation_date <= cutoff_date THEN 'train' ELSE 'test' END AS role, churn
FROM cutoffs, observations
"""

CONSTANT_BASELINE = f"""
WITH roles AS ({FOLD_ROLES}),
trained AS (SELECT cutoff_date, count(*) AS n_train, avg(churn::INT) AS p FROM roles WHERE role = 'train' GROUP BY 1)
SELECT cutoff_date, n_train, count(*) AS n_test, count(*) FILTER (churn) AS n_test_positive, p,
       {round_half_even_sql("avg((p - churn::INT) ** 2)")} AS brier_score,
       CASE WHEN count(DISTINCT churn) = 2 THEN 0.5::DOUBLE END AS auc,
       {round_half_even_sql("n_test_positive / n_test")} AS avg_precision
FROM trained JOIN roles USING (cutoff_date) WHERE role = 'test' GROUP BY cutoff_date, n_train, p
"""

_VALID_SCORES = (
    "SELECT * FROM holdout_scores WHERE p BETWEEN 0 AND 1 AND label IN (0, 1)"
)
_FOLD_SIZES = "model_name, cutoff_date, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive"

BRIER_SCORES = f"SELECT {_FOLD_SIZES}, avg((p - label) ** 2) AS brier_score FROM ({_VALID_SCORES}) GROUP BY 1, 2"

ROC_AUC_SCORES = f"""
SELECT {_FOLD_SIZES},
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
       / nullif(n_positive * (n_rows - n_positive), 0) AS auc
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM ({_VALID_SCORES}) WINDOW w AS (PARTITION BY model_name, cutoff_date ORDER BY p)
) GROUP BY 1, 2
"""

AVERAGE_PRECISIONS = f"""
SELECT {_FOLD_SIZES}, coalesce(avg(precision_here) FILTER (label = 1), 0) AS avg_precision
FROM (
    SELECT *, avg(label) OVER (PARTITION BY model_name, cutoff_date ORDER BY p DESC) AS precision_here FROM ({_VALID_SCORES})
) GROUP BY 1, 2
"""

FOLD_SUMMARY = f"""
WITH folds AS (
    SELECT model_name, 'brier_score' AS metric, {round_half_even_sql("brier_score")} AS value FROM ({BRIER_SCORES})
    UNION ALL SELECT model_name, 'auc', {round_half_even_sql("auc")} FROM ({ROC_AUC_SCORES})
    UNION ALL SELECT model_name, 'avg_precision', {round_half_even_sql("avg_precision")} FROM ({AVERAGE_PRECISIONS})
)
SELECT model_name, metric, count(value) AS n_folds, avg(value) AS mean, stddev_pop(value) AS std,
       printf('%.4f ± %.4f', {round_half_even_sql("mean")}, {round_half_even_sql("std")}) AS summary
FROM folds GROUP BY 1, 2
"""
