"""Reference SQL (DuckDB dialect) for the airport jobs."""

from __future__ import annotations


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r\\p{{Z}}]+|[\\t\\n\\x0B\\f\\r\\p{{Z}}]+$', '', 'g')"


def _nullif_blank(x: str) -> str:
    return f"nullif({_strip(x)}, '')"


def _number(x: str) -> str:
    s = _strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND NOT isinf(try_cast({s} AS DOUBLE)) THEN try_cast({s} AS DOUBLE) END")


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_strip(x)} = '')"


FILES_CTE = f"""
files AS (
  SELECT file_name, row_num, file_kind,
         {_nullif_blank('name')} AS name, {_nullif_blank('icao_code')} AS icao_code,
         {_nullif_blank('iata_code')} AS iata_code,
         {_number('latitude_deg')} AS latitude_deg, {_number('longitude_deg')} AS longitude_deg,
         {_nullif_blank('country_code')} AS country_code, {_nullif_blank('city_served')} AS city_served
  FROM airport_uploads WHERE file_kind IN ('airport', 'city')
),
validated AS (
  SELECT *, list_filter([
      CASE WHEN {_blank('name')} THEN 'Name is required' END,
      CASE WHEN {_blank('icao_code')} THEN 'ICAO code is required' END,
      CASE WHEN {_blank('iata_code')} THEN 'IATA code is required' END,
      CASE WHEN latitude_deg IS NULL THEN 'Latitude is required' END,
      CASE WHEN latitude_deg < -90 OR latitude_deg > 90 THEN 'Latitude must be between -90 and 90' END,
      CASE WHEN longitude_deg IS NULL THEN 'Longitude is required' END,
      CASE WHEN longitude_deg < -180 OR longitude_deg > 180 THEN 'Longitude must be between -180 and 180' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM files WHERE file_kind = 'airport'
)
"""

READ_AIRPORT_FILES_SQL = "WITH " + FILES_CTE + " SELECT * FROM files"

VALIDATE_AIRPORTS_SQL = "WITH " + FILES_CTE + " SELECT file_name, row_num, len(errors) = 0 AS valid, errors FROM validated"

LOAD_AIRPORT_FILES_SQL = "WITH RECURSIVE " + FILES_CTE + f""",
cand AS (
  SELECT file_name, row_num, upper({_strip('icao_code')}) AS icao_u, upper({_strip('iata_code')}) AS iata_u,
         name, latitude_deg, longitude_deg,
         CASE WHEN {_blank('country_code')} THEN 'NG' ELSE {_strip('country_code')} END AS country
  FROM validated
  WHERE len(errors) = 0
    AND length(upper({_strip('icao_code')})) = 4 AND length(upper({_strip('iata_code')})) = 3
    AND upper({_strip('icao_code')}) NOT IN (SELECT icao_code FROM airports)
    AND upper({_strip('iata_code')}) NOT IN (SELECT iata_code FROM airports)
),
ordered AS (SELECT row_number() OVER (ORDER BY file_name, row_num) AS i, * FROM cand),
walk(i, ti, tt, ok) AS (
  SELECT 0, []::VARCHAR[], []::VARCHAR[], NULL::BOOLEAN
  UNION ALL
  SELECT o.i,
         CASE WHEN NOT list_contains(w.ti, o.icao_u) AND NOT list_contains(w.tt, o.iata_u)
              THEN list_append(w.ti, o.icao_u) ELSE w.ti END,
         CASE WHEN NOT list_contains(w.ti, o.icao_u) AND NOT list_contains(w.tt, o.iata_u)
              THEN list_append(w.tt, o.iata_u) ELSE w.tt END,
         NOT list_contains(w.ti, o.icao_u) AND NOT list_contains(w.tt, o.iata_u)
  FROM walk w JOIN ordered o ON o.i = w.i + 1
)
SELECT icao_code, iata_code, name, city, country_code, latitude_deg, longitude_deg, timezone('UTC', created_at) AS created_at
FROM airports
UNION ALL
SELECT o.icao_u, o.iata_u, o.name, NULL, o.country, o.latitude_deg, o.longitude_deg, NULL
FROM ordered o JOIN walk w ON w.i = o.i AND w.ok
"""

_AIRPORT_COLS = "icao_code, iata_code, name, city, country_code, latitude_deg, longitude_deg, timezone('UTC', created_at) AS created_at"

APPLY_AIRPORT_CITIES_SQL = f"""
WITH rows AS (
  SELECT upper({_strip('icao_code')}) AS icao, {_strip('city_served')} AS city, file_name, row_num
  FROM airport_uploads WHERE file_kind = 'city' AND NOT {_blank('city_served')}
),
latest AS (SELECT icao, arg_max(city, (file_name, row_num)) AS city FROM rows GROUP BY icao)
SELECT a.icao_code, a.iata_code, a.name, coalesce(l.city, a.city) AS city, a.country_code, a.latitude_deg,
       a.longitude_deg, timezone('UTC', a.created_at) AS created_at
FROM airports a LEFT JOIN latest l ON l.icao = a.icao_code
"""

APPLY_AIRPORT_COUNTRIES_SQL = f"""
WITH rows AS (
  SELECT upper({_strip('iata_code')}) AS iata, upper({_strip('country_code')}) AS cc, file_name, row_num
  FROM airport_uploads WHERE file_kind = 'directory' AND NOT {_blank('country_code')}
),
first AS (SELECT iata, arg_min(cc, (file_name, row_num)) AS cc FROM rows GROUP BY iata)
SELECT a.icao_code, a.iata_code, a.name, a.city, coalesce(f.cc, a.country_code) AS country_code, a.latitude_deg,
       a.longitude_deg, timezone('UTC', a.created_at) AS created_at, f.cc IS NOT NULL AS resolved
FROM airports a LEFT JOIN first f ON f.iata = a.iata_code
"""

NORMALIZE_AIRPORT_DIRECTORY_SQL = f"""
WITH d AS (
  SELECT file_name, row_num, upper({_strip('icao_code')}) AS icao_code, upper({_strip('iata_code')}) AS iata_code,
         {_strip('name')} AS name, upper({_strip('country_code')}) AS country_code,
         {_number('latitude_deg')} AS latitude_deg, {_number('longitude_deg')} AS longitude_deg
  FROM airport_uploads WHERE file_kind = 'directory'
)
SELECT * FROM d
WHERE coalesce(name <> '', false) AND coalesce(icao_code <> '', false) AND coalesce(iata_code <> '', false)
  AND coalesce(country_code <> '', false) AND latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
"""

NEW_AIRPORTS_SQL = f"""
WITH c AS (
  SELECT file_name, row_num, upper({_strip('icao_code')}) AS icao_code, upper({_strip('iata_code')}) AS iata_code
  FROM airport_uploads WHERE file_kind IN ('airport', 'directory')
)
SELECT * FROM c
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.icao_code = c.icao_code)
  AND NOT EXISTS (SELECT 1 FROM airports a WHERE a.iata_code = c.iata_code)
"""

AIRPORTS_IN_COUNTRY_SQL = f"""
SELECT {_AIRPORT_COLS},
       CAST(row_number() OVER (ORDER BY lower({_strip('city')}) ASC NULLS LAST, icao_code) AS INTEGER) AS pos
FROM airports WHERE country_code = 'NG'
"""

CITY_AIRPORTS_CTE = f"""
city_airports AS (
  SELECT lower({_strip('city')}) AS city_key, upper(iata_code) AS iata_code FROM airports WHERE city IS NOT NULL
)
"""

AIRPORTS_IN_CITY_SQL = "WITH " + CITY_AIRPORTS_CTE + f""",
named AS (
  SELECT lower({_strip('origin_city')}) AS city_key FROM route_requests
  UNION SELECT lower({_strip('dest_city')}) FROM route_requests
),
codes AS (SELECT city_key, list_sort(list_distinct(list(iata_code))) AS codes FROM city_airports GROUP BY 1)
SELECT n.city_key, coalesce(c.codes, []::VARCHAR[]) AS iata_codes FROM named n LEFT JOIN codes c USING (city_key)
"""

RANKED_CITIES_CTE = f"""
rank_list AS (
  SELECT lower(c) AS rank_key, CAST(i AS INTEGER) AS city_rank
  FROM unnest(['Lagos', 'Abuja', 'Port Harcourt', 'Kano', 'Enugu', 'Owerri', 'Benin', 'Uyo', 'Asaba',
               'Ibadan', 'Yola', 'Calabar', 'Kaduna']) WITH ORDINALITY AS t(c, i)
),
cities AS (
  SELECT DISTINCT lower({_strip('city')}) AS city FROM airports WHERE country_code = 'NG' AND city IS NOT NULL
),
ranked AS (
  SELECT c.city, CAST(coalesce(r.city_rank, 100) AS INTEGER) AS city_rank,
         CAST(row_number() OVER (ORDER BY coalesce(r.city_rank, 100), c.city) AS INTEGER) AS pos
  FROM cities c LEFT JOIN rank_list r ON r.rank_key = c.city
)
"""

RANKED_CITIES_SQL = "WITH " + RANKED_CITIES_CTE + " SELECT * FROM ranked"
