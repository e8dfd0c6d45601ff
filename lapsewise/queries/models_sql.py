"""DuckDB SQL for the results of `models` that do not depend on a fitted tree model."""

from lapsewise.operators.training import SESSION_ATTRIBUTES
from lapsewise.queries.inputs_sql import OBSERVATIONS_WITH_ATTRIBUTES

_NUMERIC_COLUMNS = ", ".join(
    f"{name}::DOUBLE AS {name}"
    for name in (*SESSION_ATTRIBUTES, "city", "bd", "registered_via")
)

ENCODED_ATTRIBUTES = f"""
WITH observations AS ({OBSERVATIONS_WITH_ATTRIBUTES}), codes AS (
    SELECT gender, CASE WHEN count(*) OVER () < 40 THEN rank() OVER (ORDER BY gender) - 1 END AS code
    FROM observations WHERE gender IS NOT NULL AND observation_date < (SELECT max(observation_date) FROM observations)
    GROUP BY gender
)
SELECT session_id, observation_date, {_NUMERIC_COLUMNS}, code::DOUBLE AS gender_code,
       year(registration_init_time)::DOUBLE AS registration_year,
       month(registration_init_time)::DOUBLE AS registration_month,
       day(registration_init_time)::DOUBLE AS registration_day,
       epoch(registration_init_time)::DOUBLE AS registration_seconds
FROM observations LEFT JOIN codes USING (gender)
"""
