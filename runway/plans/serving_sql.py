"""Reference SQL (DuckDB dialect) for the traveller-facing jobs."""

from __future__ import annotations

from runway.plans.airports_sql import CITY_AIRPORTS_CTE, RANKED_CITIES_CTE, _strip
from runway.plans.core_sql import FLIGHT_TABLE_CTE
from runway.plans.messages_sql import PREDICTION_TABLE_CTE

SCHEDULE_CTE = FLIGHT_TABLE_CTE + "," + CITY_AIRPORTS_CTE + f""",
req AS (
  SELECT request_id, timezone('UTC', asked_at) AS asked_at, airline_name AS req_airline, dep_time AS req_time,
         lower({_strip('origin_city')}) AS oc, lower({_strip('dest_city')}) AS dc
  FROM route_requests
),
sched AS (
  SELECT r.request_id, r.asked_at, r.req_airline, r.req_time, f.flight_id, f.sched_dep_time, f.origin_iata,
         f.dest_iata, f.airline_name, f.airline_iata_code
  FROM req r
  JOIN city_airports o ON o.city_key = r.oc
  JOIN city_airports d ON d.city_key = r.dc
  JOIN flight_table f ON f.origin_iata = o.iata_code AND f.dest_iata = d.iata_code
   AND CAST(f.sched_dep_time AS DATE) = CAST(r.asked_at AS DATE)
),
upcoming AS (SELECT * FROM sched WHERE date_trunc('minute', sched_dep_time) > asked_at),
firsts AS (
  SELECT request_id, flight_id, sched_dep_time, origin_iata, dest_iata, airline_iata_code, airline_name
  FROM upcoming
  WHERE upper({_strip('airline_name')}) = upper({_strip('req_airline')})
    AND strftime(sched_dep_time, '%H:%M:%S.%f') = req_time || ':00.000000'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sched_dep_time, airline_name, flight_id) = 1
)
"""

_POS = "CAST(row_number() OVER (PARTITION BY request_id ORDER BY sched_dep_time, airline_name ASC NULLS LAST, flight_id) AS INTEGER)"

SEARCH_SCHEDULE_SQL = ("WITH " + SCHEDULE_CTE + " SELECT request_id, flight_id, sched_dep_time, origin_iata, dest_iata, "
                       f"airline_name, {_POS} AS pos FROM sched")

UPCOMING_FLIGHTS_SQL = ("WITH " + SCHEDULE_CTE + " SELECT request_id, flight_id, sched_dep_time, origin_iata, dest_iata, "
                        f"airline_name, {_POS} AS pos FROM upcoming")

SCHEDULE_WITH_AIRPORTS_SQL = "WITH " + SCHEDULE_CTE + """
SELECT s.request_id, s.flight_id, s.sched_dep_time, s.origin_iata, s.dest_iata, s.airline_name,
       o.name AS origin_airport_name, d.name AS dest_airport_name, strftime(s.sched_dep_time, '%H:%M') AS dep_time
FROM sched s LEFT JOIN airports o ON o.iata_code = s.origin_iata LEFT JOIN airports d ON d.iata_code = s.dest_iata
"""

ROUTE_AIRLINES_CTE = SCHEDULE_CTE + """,
airline_rows AS (
  SELECT request_id, airline_name, first_departure,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY first_departure, airline_name) AS INTEGER) AS pos
  FROM (SELECT request_id, airline_name, min(sched_dep_time) AS first_departure
        FROM upcoming WHERE airline_name IS NOT NULL GROUP BY 1, 2)
),
time_rows AS (
  SELECT request_id, dep_time, CAST(row_number() OVER (PARTITION BY request_id ORDER BY dep_time) AS INTEGER) AS pos
  FROM (SELECT DISTINCT request_id, strftime(sched_dep_time, '%H:%M') AS dep_time FROM upcoming
        WHERE upper(""" + _strip('airline_name') + ") = upper(" + _strip('req_airline') + """))
)
"""

ROUTE_AIRLINES_SQL = "WITH " + ROUTE_AIRLINES_CTE + " SELECT * FROM airline_rows"

AIRLINE_DEPARTURE_TIMES_SQL = "WITH " + ROUTE_AIRLINES_CTE + " SELECT * FROM time_rows"

FIRST_MATCHING_FLIGHT_SQL = ("WITH " + SCHEDULE_CTE + " SELECT request_id, flight_id, sched_dep_time, origin_iata, "
                             "dest_iata, airline_iata_code FROM firsts")

ANSWERS_CTE = SCHEDULE_CTE + "," + PREDICTION_TABLE_CTE + """,
latest AS (
  SELECT upper(unique_key) AS key_upper,
         arg_max(stage, (predicted_at, stage, prediction)) AS stage,
         arg_max(prediction, (predicted_at, stage, prediction)) AS prediction
  FROM history GROUP BY 1
),
resolved AS (
  SELECT r.request_id, f.flight_id, f.sched_dep_time, f.origin_iata, f.dest_iata, f.airline_name,
         o.name AS origin_airport_name, d.name AS dest_airport_name, strftime(f.sched_dep_time, '%H:%M') AS dep_time,
         f.airline_iata_code || '_' || strftime(f.sched_dep_time, '%Y-%m-%dT%H:%M:%SZ') || '_' || f.origin_iata
           || '_' || f.dest_iata AS unique_key
  FROM route_requests r
  LEFT JOIN firsts f ON f.request_id = r.request_id
  LEFT JOIN airports o ON o.iata_code = f.origin_iata
  LEFT JOIN airports d ON d.iata_code = f.dest_iata
),
answers AS (
  SELECT r.*, l.stage, l.prediction,
         CASE WHEN l.stage = 1 AND l.prediction = 0 THEN 'ON_TIME'
              WHEN l.stage = 2 AND l.prediction = 0 THEN 'MINOR_DELAY'
              WHEN l.stage = 2 AND l.prediction = 1 THEN 'SEVERE_DELAY'
              ELSE 'NO_PREDICTION' END AS verdict
  FROM resolved r LEFT JOIN latest l ON l.key_upper = upper(r.unique_key)
)
"""

LOOKUP_PREDICTIONS_SQL = "WITH " + ANSWERS_CTE + " SELECT request_id, unique_key, stage, prediction FROM answers"

ANSWER_REQUESTS_SQL = "WITH " + ANSWERS_CTE + " SELECT * FROM answers"

PAGINATE_OPTIONS_SQL = "WITH " + ROUTE_AIRLINES_CTE + "," + RANKED_CITIES_CTE + """,
items AS (
  SELECT 'city' AS list_type, 'all' AS list_id, pos, city AS label FROM ranked
  UNION ALL SELECT 'airline', CAST(request_id AS VARCHAR), pos, airline_name FROM airline_rows
  UNION ALL SELECT 'time', CAST(request_id AS VARCHAR), pos, dep_time FROM time_rows
)
SELECT list_type, list_id, pos, CAST((pos - 1) // 2 AS INTEGER) AS page,
       CASE WHEN length(label) >= 20 THEN substring(label, 1, 16) || '...' ELSE label END AS label,
       (pos - 1) // 2 < (max(pos) OVER (PARTITION BY list_type, list_id) - 1) // 2 AS has_next
FROM items
"""

BUILD_ROUTE_MENUS_SQL = "WITH " + FLIGHT_TABLE_CTE + "," + CITY_AIRPORTS_CTE + """,
g AS (
  SELECT o.city_key AS origin_city, d.city_key AS dest_city, CAST(f.sched_dep_time AS DATE) AS flight_date,
         f.airline_name, min(f.sched_dep_time) AS first_dep,
         list_sort(list_distinct(list(strftime(f.sched_dep_time, '%H:%M')))) AS dep_times
  FROM flight_table f
  JOIN city_airports o ON o.iata_code = f.origin_iata
  JOIN city_airports d ON d.iata_code = f.dest_iata
  WHERE f.airline_name IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT origin_city, dest_city, flight_date, airline_name,
       CAST(row_number() OVER (PARTITION BY origin_city, dest_city, flight_date ORDER BY first_dep, airline_name) AS INTEGER) AS airline_position,
       dep_times
FROM g
"""
