"""Reference SQL (DuckDB dialect) for the flight, weather and enrichment jobs.

Each constant is a complete query over the landed tables registered as views
under their own names. Tests run them next to the Spark jobs and compare. All
timestamps are handled as naive UTC values.
"""

from __future__ import annotations


def _ts(text: str) -> str:
    """ISO text with 'T' or 't', optional fraction and optional 'Z' -> UTC timestamp, else NULL."""
    return (f"CASE WHEN regexp_full_match(upper({text}), '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?') "
            f"THEN try_cast(rtrim(upper({text}), 'Z') AS TIMESTAMP) END")


DOMESTIC_SQL_LIST = ("'ABB','ABV','AKR','BCU','BNI','CBQ','DKA','ENU','GMO','IBA','ILR','JOS','KAD',"
                     "'KAN','LOS','MDI','MIU','MXJ','PHC','PHG','QOW','QRW','QUO','SKO','YOL','ZAR'")

NORMALIZED_FLIGHTS_CTE = f"""
norm_all AS (
  SELECT seq, timezone('UTC', landed_at) AS landed_at, feed,
         upper(flight.iataNumber) AS flight_id,
         upper(airline.name) AS airline_name,
         upper(airline.icaoCode) AS airline_icao_code,
         upper(airline.iataCode) AS airline_iata_code,
         {_ts('departure.scheduledTime')} AS sched_dep_time,
         {_ts('departure.actualTime')} AS actual_dep_time,
         {_ts('arrival.scheduledTime')} AS sched_arr_time,
         {_ts('arrival.actualTime')} AS actual_arr_time,
         upper(departure.iataCode) AS origin_iata,
         upper(arrival.iataCode) AS dest_iata,
         departure.delay AS delay_min,
         nullif(status, '') AS status
  FROM flight_records
),
norm AS (SELECT * FROM norm_all WHERE feed <> 'live' OR sched_dep_time IS NOT NULL)
"""

CHECKED_FLIGHTS_CTE = NORMALIZED_FLIGHTS_CTE + """,
checked AS (
  SELECT n.*, list_filter([
      CASE WHEN flight_id IS NULL THEN 'flight_id_null' END,
      CASE WHEN airline_name IS NULL THEN 'airline_name_null' END,
      CASE WHEN airline_icao_code IS NULL THEN 'airline_icao_code_null' END,
      CASE WHEN airline_iata_code IS NULL THEN 'airline_iata_code_null' END,
      CASE WHEN sched_dep_time IS NULL THEN 'sched_dep_time_null' END,
      CASE WHEN origin_iata IS NULL THEN 'origin_iata_null' END,
      CASE WHEN dest_iata IS NULL THEN 'dest_iata_null' END,
      CASE WHEN origin_iata IS NOT NULL AND origin_iata NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL) THEN 'origin_iata_unknown' END,
      CASE WHEN dest_iata IS NOT NULL AND dest_iata NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL) THEN 'dest_iata_unknown' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM norm n
)
"""

FLIGHT_TABLE_CTE = CHECKED_FLIGHTS_CTE + """,
flight_table AS (
  SELECT flight_id, airline_name, airline_icao_code, airline_iata_code, sched_dep_time,
         actual_dep_time, sched_arr_time, actual_arr_time, origin_iata, dest_iata, delay_min,
         status, feed, seq AS last_seq
  FROM checked
  WHERE dest_iata IN (SELECT iata_code FROM airports) AND len(reasons) = 0
  QUALIFY row_number() OVER (PARTITION BY flight_id, sched_dep_time, origin_iata, dest_iata ORDER BY seq DESC) = 1
)
"""

NORMALIZE_FLIGHT_FEED_SQL = "WITH " + NORMALIZED_FLIGHTS_CTE + " SELECT * FROM norm"

CHECK_CONSTRAINTS_SQL = "WITH " + CHECKED_FLIGHTS_CTE + " SELECT seq, len(reasons) = 0 AS accepted, reasons FROM checked"

KNOWN_DESTINATIONS_SQL = ("WITH " + NORMALIZED_FLIGHTS_CTE +
                          " SELECT * FROM norm WHERE dest_iata IN (SELECT iata_code FROM airports)")

INGEST_FLIGHT_FEEDS_SQL = "WITH " + FLIGHT_TABLE_CTE + " SELECT * FROM flight_table"

EXCLUDE_AIRLINES_SQL = ("WITH " + FLIGHT_TABLE_CTE + " SELECT * FROM flight_table "
                        "WHERE airline_name IS NULL OR airline_name NOT IN ('PRIVATE OWNER', 'ANAP JETS')")

DOMESTIC_FLIGHTS_SQL = ("WITH " + FLIGHT_TABLE_CTE + f" SELECT * FROM flight_table "
                        f"WHERE origin_iata IN ({DOMESTIC_SQL_LIST}) AND dest_iata IN ({DOMESTIC_SQL_LIST})")

CLEAN_FLIGHTS_CTE = FLIGHT_TABLE_CTE + f""",
clean_full AS (
  SELECT *, strftime(sched_dep_time, '%B') AS sched_dep_month, strftime(sched_dep_time, '%A') AS sched_dep_dow,
         CAST(hour(sched_dep_time) AS INTEGER) AS sched_dep_hour,
         CASE WHEN hour(sched_dep_time) BETWEEN 1 AND 5 THEN 'Night'
              WHEN hour(sched_dep_time) BETWEEN 6 AND 11 THEN 'Morning'
              WHEN hour(sched_dep_time) BETWEEN 12 AND 17 THEN 'Afternoon'
              WHEN hour(sched_dep_time) BETWEEN 18 AND 23 THEN 'Evening' END AS sched_dep_time_block
  FROM flight_table
  WHERE (airline_name IS NULL OR airline_name NOT IN ('PRIVATE OWNER', 'ANAP JETS'))
    AND origin_iata IN ({DOMESTIC_SQL_LIST}) AND dest_iata IN ({DOMESTIC_SQL_LIST})
    AND origin_iata <> dest_iata AND sched_dep_time IS NOT NULL
),
clean AS (
  SELECT flight_id, airline_name, airline_icao_code, airline_iata_code, sched_dep_time, sched_arr_time,
         origin_iata, dest_iata, sched_dep_month, sched_dep_dow, sched_dep_hour, sched_dep_time_block
  FROM clean_full
)
"""

CLEAN_FLIGHTS_SQL = "WITH " + CLEAN_FLIGHTS_CTE + " SELECT * FROM clean"

DELAY_LABELS_SQL = "WITH " + FLIGHT_TABLE_CTE + """,
lab AS (
  SELECT flight_id, sched_dep_time, origin_iata, dest_iata,
         coalesce(CAST(delay_min AS DOUBLE),
                  (epoch_us(actual_dep_time) - epoch_us(sched_dep_time)) / 60000000.0) AS label_delay_min
  FROM flight_table
)
SELECT *, CASE WHEN label_delay_min IS NOT NULL THEN CAST(label_delay_min > 15 AS INTEGER) END AS is_delayed,
          CASE WHEN label_delay_min IS NOT NULL THEN CAST(label_delay_min > 30 AS INTEGER) END AS is_severe
FROM lab
"""

_MEASURES = [("visibility", "visibility_km"), ("precip", "precip_mm"), ("precipprob", "precip_prob_pct"),
             ("windspeed", "wind_speed_kmph"), ("winddir", "wind_dir_deg"), ("temp", "temp_c"),
             ("humidity", "humidity_pct"), ("pressure", "pressure_mb"), ("cloudcover", "cloud_cover_pct")]
_MEASURE_SELECT = ",\n         ".join(
    f"CASE WHEN isnan(CAST(h.hour.{src} AS DOUBLE)) THEN NULL ELSE CAST(h.hour.{src} AS DOUBLE) END AS {dst}"
    for src, dst in _MEASURES)
_MEASURE_NAMES = ", ".join(dst for _, dst in _MEASURES)

READINGS_CTE = f"""
days_x AS (
  SELECT fetch_id, timezone('UTC', landed_at) AS landed_at, resolved_address AS location,
         icao_code AS airport_icao, iata_code AS airport_iata,
         unnest(days) AS day, generate_subscripts(days, 1) AS day_pos
  FROM weather_payloads
),
hours_x AS (
  SELECT *, unnest(day.hours) AS hour, generate_subscripts(day.hours, 1) AS hour_pos FROM days_x
),
readings AS (
  SELECT h.fetch_id, h.landed_at, h.location, h.airport_icao, h.airport_iata,
         h.day.datetime AS day_text, h.hour.datetime AS hour_text,
         CASE WHEN regexp_full_match(h.day.datetime, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
               AND regexp_full_match(h.hour.datetime, '\\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(h.day.datetime || ' ' || h.hour.datetime, '%Y-%m-%d %H:%M:%S') END AS datetime,
         {_MEASURE_SELECT},
         h.day_pos, h.hour_pos
  FROM hours_x h
)
"""

NORMALIZE_WEATHER_FEED_SQL = ("WITH " + READINGS_CTE + " SELECT fetch_id, landed_at, location, airport_icao, "
                              "airport_iata, day_text, hour_text, datetime, " + _MEASURE_NAMES + " FROM readings")

WEATHER_TABLE_CTE = READINGS_CTE + f""",
accepted_readings AS (
  SELECT r.* FROM readings r
  WHERE r.datetime IS NOT NULL AND r.location IS NOT NULL AND r.airport_icao IS NOT NULL AND r.airport_iata IS NOT NULL
    AND EXISTS (SELECT 1 FROM airports a WHERE a.icao_code = r.airport_icao AND a.iata_code = r.airport_iata)
),
weather AS (
  SELECT location, airport_icao, airport_iata, datetime, {_MEASURE_NAMES},
         min(landed_at) OVER (PARTITION BY location, airport_icao, airport_iata, datetime) AS first_landed_at,
         fetch_id AS last_fetch_id
  FROM accepted_readings
  QUALIFY row_number() OVER (PARTITION BY location, airport_icao, airport_iata, datetime
                             ORDER BY landed_at DESC, fetch_id DESC, day_pos DESC, hour_pos DESC) = 1
)
"""

INGEST_WEATHER_FEEDS_SQL = "WITH " + WEATHER_TABLE_CTE + " SELECT * FROM weather"

_FILL = ",\n         ".join(f"last_value({c} IGNORE NULLS) OVER w_run AS {c}" for _, c in _MEASURES)

WEATHER_FEATURES_CTE = WEATHER_TABLE_CTE + f""",
wf_base AS (
  SELECT airport_iata, airport_icao, datetime, visibility_km, precip_mm, precip_prob_pct,
         CASE WHEN wind_speed_kmph <= 100 THEN wind_speed_kmph END AS wind_speed_kmph,
         wind_dir_deg, temp_c, humidity_pct, pressure_mb, cloud_cover_pct
  FROM weather
),
wf_filled AS (
  SELECT airport_iata, airport_icao, datetime,
         {_FILL}
  FROM wf_base
  WINDOW w_run AS (PARTITION BY airport_iata ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
wf_rolled AS (
  SELECT *,
         lag(wind_speed_kmph) OVER w_ord AS wind_speed_prev1h,
         round_even(avg(wind_speed_kmph) OVER w3 * 1000, 0) / 1000 AS wind_speed_3h_mean,
         sum(precip_mm) OVER w3 AS precip_3h_sum,
         round_even(avg(visibility_km) OVER w3 * 1000, 0) / 1000 AS visibility_3h_mean
  FROM wf_filled
  WINDOW w_ord AS (PARTITION BY airport_iata ORDER BY datetime),
         w3 AS (PARTITION BY airport_iata ORDER BY datetime ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT airport_iata, airport_icao, datetime, visibility_km, coalesce(precip_mm, 0.0) AS precip_mm,
         precip_prob_pct, wind_speed_kmph, ((wind_dir_deg % 360) + 360) % 360 AS wind_dir_deg,
         temp_c, humidity_pct, pressure_mb, cloud_cover_pct, wind_speed_prev1h, wind_speed_3h_mean,
         precip_3h_sum, visibility_3h_mean,
         CASE WHEN visibility_km < 2 THEN 1 ELSE 0 END AS low_visibility_flag,
         CASE WHEN wind_speed_kmph > 50 THEN 1 ELSE 0 END AS high_wind_flag,
         CASE WHEN humidity_pct > 60 THEN 1 ELSE 0 END AS high_humidity_flag,
         CASE WHEN coalesce(precip_mm, 0.0) <= 0.2 THEN 'none' WHEN coalesce(precip_mm, 0.0) <= 2.5 THEN 'light'
              WHEN coalesce(precip_mm, 0.0) <= 7.6 THEN 'moderate' WHEN coalesce(precip_mm, 0.0) <= 50 THEN 'heavy'
              ELSE 'very_heavy' END AS rain_intensity,
         -wind_speed_kmph * sin(radians(((wind_dir_deg % 360) + 360) % 360)) AS wind_u,
         -wind_speed_kmph * cos(radians(((wind_dir_deg % 360) + 360) % 360)) AS wind_v
  FROM wf_rolled
)
"""

WEATHER_FEATURES_SQL = "WITH " + WEATHER_FEATURES_CTE + " SELECT * FROM features"

FEATURE_NAMES = ["visibility_km", "precip_mm", "precip_prob_pct", "wind_speed_kmph", "wind_dir_deg", "temp_c",
                 "humidity_pct", "pressure_mb", "cloud_cover_pct", "wind_speed_prev1h", "wind_speed_3h_mean",
                 "precip_3h_sum", "visibility_3h_mean", "low_visibility_flag", "high_wind_flag",
                 "high_humidity_flag", "rain_intensity", "wind_u", "wind_v"]


def _nearest(side: str, key: str, time: str, hours: int, backward: bool = False) -> str:
    cols = ", ".join(f"w.{c} AS {side}_{c}" for c in FEATURE_NAMES)
    lower = f"c.{time} - INTERVAL {hours} HOUR"
    upper = f"c.{time}" if backward else f"c.{time} + INTERVAL {hours} HOUR"
    order = "w.datetime DESC" if backward else "abs(epoch_us(w.datetime) - epoch_us(c.{0})), w.datetime".format(time)
    return f"""
{side}_pick AS (
  SELECT c.flight_id AS k1, c.sched_dep_time AS k2, c.origin_iata AS k3, c.dest_iata AS k4,
         w.datetime AS {side}_datetime, {cols}
  FROM clean c JOIN features w ON w.airport_iata = c.{key} AND w.datetime BETWEEN {lower} AND {upper}
  QUALIFY row_number() OVER (PARTITION BY c.flight_id, c.sched_dep_time, c.origin_iata, c.dest_iata ORDER BY {order}) = 1
)"""


ENRICHED_CTE = CLEAN_FLIGHTS_CTE + "," + WEATHER_FEATURES_CTE + "," + _nearest("origin", "origin_iata", "sched_dep_time", 2) \
    + "," + _nearest("dest", "dest_iata", "sched_arr_time", 2) + """,
enriched AS (
  SELECT c.*, o.* EXCLUDE (k1, k2, k3, k4), d.* EXCLUDE (k1, k2, k3, k4)
  FROM clean c
  LEFT JOIN origin_pick o ON o.k1 = c.flight_id AND o.k2 = c.sched_dep_time AND o.k3 = c.origin_iata AND o.k4 = c.dest_iata
  LEFT JOIN dest_pick d ON d.k1 = c.flight_id AND d.k2 = c.sched_dep_time AND d.k3 = c.origin_iata AND d.k4 = c.dest_iata
)
"""

_ORIGIN_COLS = ", ".join(f"origin_{c}" for c in FEATURE_NAMES)
_DEST_COLS = ", ".join(f"dest_{c}" for c in FEATURE_NAMES)

FLIGHTS_WITH_WEATHER_CTE = ENRICHED_CTE + f""",
fww AS (
  SELECT flight_id, airline_name, airline_icao_code, airline_iata_code, sched_dep_time, sched_arr_time,
         origin_iata, dest_iata, sched_dep_month, sched_dep_dow, sched_dep_hour, sched_dep_time_block,
         {_ORIGIN_COLS}, {_DEST_COLS},
         airline_iata_code || '_' || strftime(sched_dep_time, '%Y-%m-%dT%H:%M:%SZ') || '_' || origin_iata || '_' || dest_iata AS unique_key,
         origin_iata || '-' || dest_iata AS route
  FROM enriched
)
"""

FLIGHTS_WITH_WEATHER_SQL = "WITH " + FLIGHTS_WITH_WEATHER_CTE + " SELECT * FROM fww"

ASOF_ORIGIN_WEATHER_SQL = ("WITH " + ENRICHED_CTE + " SELECT flight_id, sched_dep_time, origin_iata, dest_iata, "
                           "origin_datetime, " + _ORIGIN_COLS + " FROM enriched")

ASOF_DEST_WEATHER_SQL = ("WITH " + ENRICHED_CTE + " SELECT flight_id, sched_dep_time, origin_iata, dest_iata, "
                         "sched_arr_time, dest_datetime, " + _DEST_COLS + " FROM enriched")

ASOF_WEATHER_LOOKBACK_SQL = "WITH " + CLEAN_FLIGHTS_CTE + "," + WEATHER_FEATURES_CTE + "," + \
    _nearest("origin", "origin_iata", "sched_dep_time", 5, backward=True) + f"""
SELECT c.flight_id, c.sched_dep_time, c.origin_iata, c.dest_iata, o.origin_datetime, {", ".join("o." + x for x in _ORIGIN_COLS.split(", "))}
FROM clean c
LEFT JOIN origin_pick o ON o.k1 = c.flight_id AND o.k2 = c.sched_dep_time AND o.k3 = c.origin_iata AND o.k4 = c.dest_iata
"""

RUN_SUMMARY_SQL = "WITH " + ENRICHED_CTE + f"""
SELECT (SELECT count(*) FROM flight_table) AS flights_read,
       (SELECT count(*) FROM flight_table WHERE airline_name IS NULL OR airline_name NOT IN ('PRIVATE OWNER', 'ANAP JETS')) AS after_airline_filter,
       (SELECT count(*) FROM flight_table WHERE (airline_name IS NULL OR airline_name NOT IN ('PRIVATE OWNER', 'ANAP JETS'))
          AND origin_iata IN ({DOMESTIC_SQL_LIST}) AND dest_iata IN ({DOMESTIC_SQL_LIST})) AS after_domestic_filter,
       (SELECT count(*) FROM flight_table WHERE (airline_name IS NULL OR airline_name NOT IN ('PRIVATE OWNER', 'ANAP JETS'))
          AND origin_iata IN ({DOMESTIC_SQL_LIST}) AND dest_iata IN ({DOMESTIC_SQL_LIST}) AND origin_iata <> dest_iata) AS after_self_route_filter,
       (SELECT count(*) FROM clean) AS after_unscheduled_filter,
       (SELECT count(*) FROM weather) AS weather_rows,
       (SELECT count(*) FROM enriched WHERE origin_datetime IS NOT NULL) AS with_origin_weather,
       (SELECT count(*) FROM enriched WHERE dest_datetime IS NOT NULL) AS with_dest_weather
"""
