"""Reference SQL (DuckDB dialect) for the fetch-planning and repair jobs."""

from __future__ import annotations

from runway.plans.core_sql import FLIGHT_TABLE_CTE, READINGS_CTE, WEATHER_TABLE_CTE
from runway.plans.messages_sql import NORMALIZED_TRACKED_CTE

MARKS_CTE = FLIGHT_TABLE_CTE + "," + WEATHER_TABLE_CTE + "," + NORMALIZED_TRACKED_CTE + """,
marks AS (
  SELECT 'flights' AS feed, origin_iata AS airport_iata, max(sched_dep_time) AS mark
  FROM flight_table WHERE feed = 'history' GROUP BY 2
  UNION ALL SELECT 'weather', airport_iata, max(datetime) FROM weather GROUP BY 2
  UNION ALL SELECT 'tracked', origin_iata, max(first_seen) FROM movements WHERE first_seen IS NOT NULL GROUP BY 2
)
"""

HIGH_WATER_MARKS_SQL = "WITH " + MARKS_CTE + " SELECT * FROM marks"

PLAN_MISSING_RANGES_SQL = "WITH " + MARKS_CTE + """,
feeds AS (
  SELECT * FROM (VALUES ('weather', INTERVAL 24 HOUR), ('flights', INTERVAL 5 DAY), ('tracked', INTERVAL 0 SECOND)) t(feed, overlap)
),
starts AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-01-01' - INTERVAL 360 DAY, TIMESTAMP '2026-01-01', INTERVAL 14 DAY)) AS s
),
base AS (
  SELECT a.iata_code AS airport_iata, f.feed, m.mark - f.overlap AS resume_from, st.s,
         least(st.s + INTERVAL 14 DAY, TIMESTAMP '2026-01-01') AS e
  FROM airports a CROSS JOIN feeds f CROSS JOIN starts st
  LEFT JOIN marks m ON m.airport_iata = a.iata_code AND m.feed = f.feed
  WHERE st.s < TIMESTAMP '2026-01-01'
),
capped AS (
  SELECT airport_iata, feed, resume_from, CAST(s AS DATE) AS range_start,
         CASE WHEN feed IN ('flights', 'tracked') THEN least(CAST(e AS DATE), CAST(TIMESTAMP '2026-01-01' - INTERVAL 4 DAY AS DATE))
              ELSE CAST(e AS DATE) END AS range_end
  FROM base
  WHERE feed NOT IN ('flights', 'tracked') OR s <= TIMESTAMP '2026-01-01' - INTERVAL 4 DAY
)
SELECT airport_iata, feed,
       CASE WHEN resume_from IS NOT NULL AND CAST(range_start AS TIMESTAMP) < resume_from THEN CAST(resume_from AS DATE)
            ELSE range_start END AS range_start,
       range_end, resume_from
FROM capped
WHERE resume_from IS NULL OR CAST(range_end AS TIMESTAMP) > resume_from
"""

CODE_MAP_CTE = FLIGHT_TABLE_CTE + """,
per_icao AS (
  SELECT airline_icao_code, min(airline_iata_code) AS airline_iata_code FROM flight_table
  WHERE coalesce(airline_icao_code <> '', false) AND coalesce(airline_iata_code <> '', false) GROUP BY 1
),
code_map AS (SELECT airline_iata_code, min(airline_icao_code) AS airline_icao_code FROM per_icao GROUP BY 1)
"""

AIRLINE_CODE_MAP_SQL = "WITH " + CODE_MAP_CTE + " SELECT * FROM code_map"

REPAIR_AIRLINE_CODES_SQL = "WITH " + CODE_MAP_CTE + """
SELECT f.flight_id, f.airline_name, coalesce(m.airline_icao_code, f.airline_icao_code) AS airline_icao_code,
       f.airline_iata_code, f.sched_dep_time, f.actual_dep_time, f.sched_arr_time, f.actual_arr_time, f.origin_iata,
       f.dest_iata, f.delay_min, f.status, f.feed, f.last_seq
FROM flight_table f LEFT JOIN code_map m ON m.airline_iata_code = f.airline_iata_code
"""

PUBLISH_FEED_ENVELOPES_SQL = "WITH " + READINGS_CTE + """,
p AS (SELECT fetch_id, iata_code FROM weather_payloads)
SELECT r.fetch_id, p.iata_code,
       CAST(to_json(list({'location': location, 'icao_code': airport_icao, 'iata_code': airport_iata,
                          'datetime': strftime(datetime, '%Y-%m-%dT%H:%M:%SZ'),
                          'visibility': visibility_km, 'precipitation': precip_mm,
                          'precipitation_probability': precip_prob_pct, 'wind_speed': wind_speed_kmph,
                          'wind_direction': wind_dir_deg, 'temperature': temp_c, 'humidity': humidity_pct,
                          'pressure': pressure_mb, 'cloud_cover': cloud_cover_pct}
                         ORDER BY datetime IS NULL, datetime, day_pos, hour_pos)) AS VARCHAR) AS value
FROM readings r JOIN p ON p.fetch_id = r.fetch_id
GROUP BY r.fetch_id, p.iata_code
"""
