"""Reference SQL (DuckDB dialect) for the encoding, feature and congestion jobs.

Training rows are flights with weather departing before 2025-10-01 00:00 UTC,
the default cutoff, each carrying its delay from the flight table.
"""

from __future__ import annotations

from runway.plans.core_sql import CLEAN_FLIGHTS_CTE, FEATURE_NAMES as WEATHER_NAMES, FLIGHTS_WITH_WEATHER_CTE

CUTOFF = "TIMESTAMP '2025-10-01 00:00:00'"
KEY = "flight_id, sched_dep_time, origin_iata, dest_iata"

TRAINING_CTE = FLIGHTS_WITH_WEATHER_CTE + f""",
rows_d AS (
  SELECT f.*, ft.delay_min
  FROM fww f JOIN flight_table ft USING (flight_id, sched_dep_time, origin_iata, dest_iata)
),
t_rows AS (SELECT * FROM rows_d WHERE sched_dep_time < {CUTOFF}),
g0 AS (SELECT avg(CAST(delay_min AS DOUBLE)) AS g FROM t_rows),
smooth AS (
  SELECT airline_name, route,
         CASE WHEN count(delay_min) > 0
              THEN count(delay_min) / (count(delay_min) + 19.0) * avg(CAST(delay_min AS DOUBLE))
                   + 19.0 / (count(delay_min) + 19.0) * (SELECT g FROM g0)
              ELSE (SELECT g FROM g0) END AS v
  FROM t_rows WHERE airline_name IS NOT NULL AND route IS NOT NULL GROUP BY airline_name, route
),
adj AS (
  SELECT r.*, coalesce(s.v, (SELECT g FROM g0)) AS adjusted_delay_min
  FROM rows_d r LEFT JOIN smooth s ON s.airline_name = r.airline_name AND s.route = r.route
),
t_adj AS (SELECT * FROM adj WHERE sched_dep_time < {CUTOFF}),
g1 AS (SELECT avg(adjusted_delay_min) AS g FROM t_adj),
m_route AS (SELECT route, avg(adjusted_delay_min) AS v FROM t_adj WHERE route IS NOT NULL GROUP BY 1),
m_airline AS (SELECT airline_name, avg(adjusted_delay_min) AS v FROM t_adj WHERE airline_name IS NOT NULL GROUP BY 1),
m_pair AS (SELECT airline_name, route, avg(adjusted_delay_min) AS v FROM t_adj
           WHERE airline_name IS NOT NULL AND route IS NOT NULL GROUP BY 1, 2),
m_month AS (SELECT sched_dep_month, avg(adjusted_delay_min) AS v FROM t_adj WHERE sched_dep_month IS NOT NULL GROUP BY 1),
m_dow AS (SELECT sched_dep_dow, avg(adjusted_delay_min) AS v FROM t_adj WHERE sched_dep_dow IS NOT NULL GROUP BY 1),
m_block AS (SELECT sched_dep_time_block, avg(adjusted_delay_min) AS v FROM t_adj WHERE sched_dep_time_block IS NOT NULL GROUP BY 1),
tm AS (
  SELECT a.*,
         coalesce(r.v, (SELECT g FROM g1)) AS route_adj_delay_mean,
         coalesce(al.v, (SELECT g FROM g1)) AS airline_adj_delay_mean,
         coalesce(p.v, (SELECT g FROM g1)) AS route_airline_adj_delay_mean,
         coalesce(mo.v, (SELECT g FROM g1)) AS sched_dep_month_enc,
         coalesce(dw.v, (SELECT g FROM g1)) AS sched_dep_dow_enc,
         coalesce(b.v, (SELECT g FROM g1)) AS sched_dep_time_block_enc
  FROM adj a
  LEFT JOIN m_route r ON r.route = a.route
  LEFT JOIN m_airline al ON al.airline_name = a.airline_name
  LEFT JOIN m_pair p ON p.airline_name = a.airline_name AND p.route = a.route
  LEFT JOIN m_month mo ON mo.sched_dep_month = a.sched_dep_month
  LEFT JOIN m_dow dw ON dw.sched_dep_dow = a.sched_dep_dow
  LEFT JOIN m_block b ON b.sched_dep_time_block = a.sched_dep_time_block
),
route_n AS (SELECT route, count(*) AS n FROM t_rows WHERE route IS NOT NULL GROUP BY 1),
route_m AS (SELECT median(n) AS m FROM route_n),
act AS (
  SELECT r.*, coalesce(n.n, 0) AS route_freq,
         CASE WHEN coalesce(n.n, 0) > (SELECT m FROM route_m) THEN 1 ELSE 0 END AS is_busy_route
  FROM tm r LEFT JOIN route_n n ON n.route = r.route
),
c_air AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT airline_name AS v FROM t_rows WHERE airline_name IS NOT NULL)),
c_orain AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT origin_rain_intensity AS v FROM t_rows WHERE origin_rain_intensity IS NOT NULL)),
c_drain AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT dest_rain_intensity AS v FROM t_rows WHERE dest_rain_intensity IS NOT NULL)),
coded AS (
  SELECT a.*, CAST(coalesce(x.code, -1) AS INTEGER) AS airline_name_code,
         CAST(coalesce(o.code, -1) AS INTEGER) AS origin_rain_intensity_code,
         CAST(coalesce(d.code, -1) AS INTEGER) AS dest_rain_intensity_code
  FROM act a
  LEFT JOIN c_air x ON x.v = a.airline_name
  LEFT JOIN c_orain o ON o.v = a.origin_rain_intensity
  LEFT JOIN c_drain d ON d.v = a.dest_rain_intensity
)
"""

SMOOTHED_DELAY_ENCODING_SQL = "WITH " + TRAINING_CTE + f" SELECT {KEY}, adjusted_delay_min FROM adj"

TARGET_MEAN_ENCODING_SQL = "WITH " + TRAINING_CTE + f""" SELECT {KEY}, route_adj_delay_mean, airline_adj_delay_mean,
  route_airline_adj_delay_mean, sched_dep_month_enc, sched_dep_dow_enc, sched_dep_time_block_enc FROM tm"""

ROUTE_ACTIVITY_SQL = "WITH " + TRAINING_CTE + f" SELECT {KEY}, route_freq, is_busy_route FROM act"

ORDINAL_ENCODE_SQL = "WITH " + TRAINING_CTE + f""" SELECT {KEY}, airline_name_code, origin_rain_intensity_code,
  dest_rain_intensity_code FROM coded"""


def _clean(expr: str) -> str:
    return f"coalesce(CASE WHEN isnan(CAST({expr} AS DOUBLE)) OR isinf(CAST({expr} AS DOUBLE)) THEN NULL ELSE CAST({expr} AS DOUBLE) END, 0.0)"


def _feature_select() -> str:
    src = {"airline_name": "airline_name_code", "origin_rain_intensity": "origin_rain_intensity_code",
           "dest_rain_intensity": "dest_rain_intensity_code",
           "temp_diff": "origin_temp_c - dest_temp_c", "visibility_diff": "origin_visibility_km - dest_visibility_km",
           "wind_speed_diff": "origin_wind_speed_kmph - dest_wind_speed_kmph",
           "precip_prob_diff": "origin_precip_prob_pct - dest_precip_prob_pct",
           "origin_weather_index": "0.4 * origin_wind_speed_kmph + 0.3 * origin_precip_prob_pct + 0.3 * origin_cloud_cover_pct",
           "dest_weather_index": "0.4 * dest_wind_speed_kmph + 0.3 * dest_precip_prob_pct + 0.3 * dest_cloud_cover_pct"}
    names = (["airline_name"] + [f"origin_{c}" for c in WEATHER_NAMES] + [f"dest_{c}" for c in WEATHER_NAMES]
             + ["route_adj_delay_mean", "airline_adj_delay_mean", "route_airline_adj_delay_mean",
                "sched_dep_month_enc", "sched_dep_dow_enc", "sched_dep_time_block_enc",
                "temp_diff", "visibility_diff", "wind_speed_diff", "precip_prob_diff",
                "origin_weather_index", "dest_weather_index", "route_freq", "is_busy_route"])
    return ", ".join(f"{_clean(src.get(n, n))} AS {n}" for n in names)


FLIGHT_FEATURES_SQL = "WITH " + TRAINING_CTE + f" SELECT {KEY}, unique_key, {_feature_select()} FROM coded"

CHRONOLOGICAL_SPLIT_SQL = "WITH " + FLIGHTS_WITH_WEATHER_CTE + f""",
lab AS (
  SELECT f.flight_id, f.sched_dep_time, f.origin_iata, f.dest_iata,
         coalesce(CAST(ft.delay_min AS DOUBLE), (epoch_us(ft.actual_dep_time) - epoch_us(ft.sched_dep_time)) / 60000000.0) AS label
  FROM fww f JOIN flight_table ft USING (flight_id, sched_dep_time, origin_iata, dest_iata)
)
SELECT {KEY}, CASE WHEN sched_dep_time < {CUTOFF} THEN 'train' ELSE 'test' END AS split FROM lab WHERE label IS NOT NULL
"""

TIME_AWARE_ENCODING_SQL = "WITH " + FLIGHTS_WITH_WEATHER_CTE + f""",
r AS (
  SELECT f.flight_id, f.sched_dep_time, f.origin_iata, f.dest_iata, f.airline_name, f.route,
         CAST(ft.delay_min AS DOUBLE) AS d
  FROM fww f JOIN flight_table ft USING (flight_id, sched_dep_time, origin_iata, dest_iata)
),
s AS (
  SELECT *,
    coalesce(sum(d) OVER (ORDER BY sched_dep_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
      - coalesce(sum(d) OVER (PARTITION BY sched_dep_time), 0) AS gs,
    count(d) OVER (ORDER BY sched_dep_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - count(d) OVER (PARTITION BY sched_dep_time) AS gn,
    CASE WHEN airline_name IS NULL THEN 0 ELSE
      coalesce(sum(d) OVER (PARTITION BY airline_name, route ORDER BY sched_dep_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
      - coalesce(sum(d) OVER (PARTITION BY airline_name, route, sched_dep_time), 0) END AS ns,
    CASE WHEN airline_name IS NULL THEN 0 ELSE
      count(d) OVER (PARTITION BY airline_name, route ORDER BY sched_dep_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - count(d) OVER (PARTITION BY airline_name, route, sched_dep_time) END AS nn
  FROM r
)
SELECT {KEY},
  CASE WHEN gn = 0 THEN NULL WHEN nn = 0 THEN gs / gn
       ELSE nn / (nn + 19.0) * (ns / nn) + 19.0 / (nn + 19.0) * (gs / gn) END AS time_aware_delay_enc
FROM s
"""

CONCURRENT_DEPARTURES_SQL = "WITH " + CLEAN_FLIGHTS_CTE + """
SELECT a.flight_id, a.sched_dep_time, a.origin_iata, a.dest_iata, count(*) - 1 AS concurrent_departures
FROM clean a JOIN clean b ON b.origin_iata = a.origin_iata
  AND b.sched_dep_time BETWEEN a.sched_dep_time - INTERVAL 30 MINUTE AND a.sched_dep_time + INTERVAL 30 MINUTE
GROUP BY a.flight_id, a.sched_dep_time, a.origin_iata, a.dest_iata
"""

ORIGIN_STRESS_SQL = "WITH " + CLEAN_FLIGHTS_CTE + """
SELECT a.flight_id, a.sched_dep_time, a.origin_iata, a.dest_iata, count(b.flight_id) AS origin_departures_3h
FROM clean a LEFT JOIN clean b ON b.origin_iata = a.origin_iata
  AND b.sched_dep_time >= a.sched_dep_time - INTERVAL 3 HOUR AND b.sched_dep_time < a.sched_dep_time
GROUP BY a.flight_id, a.sched_dep_time, a.origin_iata, a.dest_iata
"""

CASCADE_SCORING_SQL = "WITH " + TRAINING_CTE + f""",
feat AS (SELECT {KEY}, unique_key, {_feature_select()} FROM coded)
SELECT {KEY}, unique_key,
       CAST(CASE WHEN route_airline_adj_delay_mean > 15 THEN 2 ELSE 1 END AS INTEGER) AS stage,
       CAST(CASE WHEN route_airline_adj_delay_mean > 15 THEN CASE WHEN origin_weather_index > 40 THEN 1 ELSE 0 END
                 ELSE 0 END AS INTEGER) AS prediction
FROM feat
"""
