"""Reference SQL (DuckDB dialect) for the monitoring reports."""

from __future__ import annotations

from runway.plans.core_sql import DELAY_LABELS_SQL
from runway.plans.messages_sql import DECODED_CTE

SCORING_RUN_REPORT_SQL = "WITH " + DECODED_CTE + """,
records AS (SELECT DISTINCT unique_key, stage, prediction, predicted_at FROM decoded),
judged AS (
  SELECT *, coalesce(unique_key IS NOT NULL AND predicted_at IS NOT NULL
                     AND (stage = 1 AND prediction = 0 OR stage = 2 AND prediction IN (0, 1)), false) AS accepted
  FROM records
)
SELECT CAST(predicted_at AS DATE) AS run_date, count(*) AS total, count(*) FILTER (WHERE accepted) AS scored,
       count(*) FILTER (WHERE prediction IS NULL) AS failed,
       count(*) FILTER (WHERE prediction IS NOT NULL AND NOT accepted) AS invalid,
       count(*) FILTER (WHERE accepted AND stage = 2) AS flagged_late
FROM judged GROUP BY 1
"""

AIRPORT_DISRUPTIONS_SQL = f"""
WITH labelled AS ({DELAY_LABELS_SQL}),
daily AS (
  SELECT origin_iata AS airport, CAST(sched_dep_time AS DATE) AS day, count(*) AS n, sum(label_delay_min) AS delay,
         sum(is_severe) AS severe, avg(label_delay_min) AS mean
  FROM labelled WHERE label_delay_min IS NOT NULL GROUP BY 1, 2
),
late AS (
  SELECT d.airport, d.day, any_value(d.n) AS n, any_value(d.delay) AS delay, any_value(d.severe) AS severe, avg(b.mean) AS usual
  FROM daily d JOIN daily b ON b.airport = d.airport AND b.day BETWEEN d.day - 28 AND d.day - 1
  GROUP BY d.airport, d.day
  HAVING count(*) >= 14 AND any_value(d.mean) >= 15 + 1e-9
     AND any_value(d.mean) >= avg(b.mean) + 2 * stddev_samp(b.mean) + 1e-9
),
starts AS (
  SELECT *, (SELECT max(s.day) FROM late s WHERE s.airport = l.airport AND s.day <= l.day
             AND NOT EXISTS (SELECT 1 FROM late p WHERE p.airport = s.airport AND p.day = s.day - 1)) AS start_day
  FROM late l
)
SELECT airport AS airport_iata, start_day, max(day) AS end_day, CAST(sum(n) AS BIGINT) AS flights, sum(delay) / sum(n) AS mean_delay_min,
       sum(severe) / sum(n) AS severe_share, arg_min(usual, day) AS usual_delay_min
FROM starts GROUP BY airport, start_day
"""
