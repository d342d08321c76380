"""Reference SQL (DuckDB dialect) for the predictions topic and tracked-movement jobs."""

from __future__ import annotations

from runway.plans.core_sql import _ts

ENVELOPE_CTE = """
msgs AS (
  SELECT msg_offset, value, CASE WHEN json_valid(value) THEN json_type(value::JSON) END AS kind
  FROM prediction_messages
),
elems AS (
  SELECT msg_offset, 0 AS pos, value::JSON AS e FROM msgs WHERE kind = 'OBJECT'
  UNION ALL
  SELECT m.msg_offset, CAST(u.pos - 1 AS INTEGER) AS pos, u.e
  FROM msgs m, unnest(json_extract(m.value, '$[*]')) WITH ORDINALITY AS u(e, pos)
  WHERE m.kind = 'ARRAY'
),
unpacked AS (
  SELECT msg_offset, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(e, '$.unique_key') = 'VARCHAR' THEN e ->> '$.unique_key' END AS unique_key,
         CASE WHEN json_type(e, '$.stage') IN ('BIGINT', 'UBIGINT') THEN try_cast(e ->> '$.stage' AS INTEGER) END AS stage,
         CASE WHEN json_type(e, '$.prediction') IN ('BIGINT', 'UBIGINT') THEN try_cast(e ->> '$.prediction' AS INTEGER) END AS prediction,
         CASE WHEN json_type(e, '$.timestamp') = 'VARCHAR' THEN e ->> '$.timestamp' END AS predicted_at
  FROM elems WHERE json_type(e) = 'OBJECT'
)
"""

UNPACK_ENVELOPE_SQL = "WITH " + ENVELOPE_CTE + " SELECT * FROM unpacked"

DECODED_CTE = ENVELOPE_CTE + f""",
decoded AS (
  SELECT msg_offset, pos, unique_key, stage, prediction, {_ts('predicted_at')} AS predicted_at FROM unpacked
)
"""

DECODE_LENIENT_SQL = "WITH " + DECODED_CTE + " SELECT * FROM decoded"

PREDICTION_TABLE_CTE = DECODED_CTE + """,
history AS (
  SELECT unique_key, stage, prediction,
         arg_max(predicted_at, (msg_offset, pos)) AS predicted_at,
         min(msg_offset) AS first_offset
  FROM decoded
  WHERE unique_key IS NOT NULL AND stage IS NOT NULL AND prediction IS NOT NULL AND predicted_at IS NOT NULL
    AND (stage, prediction) IN ((1, 0), (2, 0), (2, 1))
  GROUP BY unique_key, stage, prediction
)
"""

INGEST_PREDICTIONS_SQL = "WITH " + PREDICTION_TABLE_CTE + " SELECT * FROM history"

WRITE_PREDICTIONS_SQL = "WITH " + PREDICTION_TABLE_CTE + """
SELECT unique_key, stage,
       CAST(json_object('unique_key', unique_key, 'stage', stage, 'prediction', prediction,
                        'timestamp', strftime(predicted_at, '%Y-%m-%dT%H:%M:%S.%fZ')) AS VARCHAR) AS value
FROM history
"""

READ_LOG_SLICE_SQL = """
SELECT msg_offset, kafka_partition, topic, timezone('UTC', kafka_ts) AS kafka_ts, value FROM prediction_messages
"""

NORMALIZED_TRACKED_CTE = f"""
tracked_norm AS (
  SELECT seq, timezone('UTC', landed_at) AS landed_at, flight AS flight_id, reg AS tail_number,
         operating_as AS operating_icao, painted_as AS painted_icao,
         {_ts('datetime_takeoff')} AS actual_dep_time, {_ts('datetime_landed')} AS actual_arr_time,
         upper(orig_iata) AS origin_iata, upper(dest_iata) AS dest_iata,
         upper(orig_icao) AS origin_icao, upper(dest_icao) AS dest_icao,
         {_ts('first_seen')} AS first_seen, {_ts('last_seen')} AS last_seen, flight_ended
  FROM tracked_flights WHERE dest_iata IS NOT NULL
),
movements AS (
  SELECT flight_id, tail_number, operating_icao, painted_icao, actual_dep_time, actual_arr_time, origin_iata,
         dest_iata, origin_icao, dest_icao, first_seen, last_seen, flight_ended, seq AS first_seq
  FROM tracked_norm
  WHERE dest_iata IN (SELECT iata_code FROM airports)
  QUALIFY row_number() OVER (PARTITION BY flight_id, actual_dep_time, actual_arr_time, origin_iata, dest_iata
                             ORDER BY seq) = 1
)
"""

NORMALIZE_TRACKED_FEED_SQL = "WITH " + NORMALIZED_TRACKED_CTE + " SELECT * FROM tracked_norm"

INGEST_TRACKED_FLIGHTS_SQL = "WITH " + NORMALIZED_TRACKED_CTE + " SELECT * FROM movements"


def _evaluate_sql() -> str:
    from runway.plans.core_sql import FLIGHT_TABLE_CTE

    return "WITH " + FLIGHT_TABLE_CTE + "," + PREDICTION_TABLE_CTE + """,
latest AS (
  SELECT upper(unique_key) AS key_upper,
         arg_max(stage, (predicted_at, stage, prediction)) AS stage,
         arg_max(prediction, (predicted_at, stage, prediction)) AS prediction
  FROM history GROUP BY 1
),
lab AS (
  SELECT airline_iata_code || '_' || strftime(sched_dep_time, '%Y-%m-%dT%H:%M:%SZ') || '_' || origin_iata || '_' || dest_iata AS unique_key,
         coalesce(CAST(delay_min AS DOUBLE), (epoch_us(actual_dep_time) - epoch_us(sched_dep_time)) / 60000000.0) AS d
  FROM flight_table
),
m AS (
  SELECT l.stage, l.prediction, CAST(b.d > 15 AS INTEGER) AS is_delayed, CAST(b.d > 30 AS INTEGER) AS is_severe
  FROM lab b JOIN latest l ON l.key_upper = upper(b.unique_key)
  WHERE b.d IS NOT NULL AND b.unique_key IS NOT NULL
),
c AS (
  SELECT 1 AS stage,
         count(*) FILTER (WHERE stage = 2 AND is_delayed = 1) AS tp, count(*) FILTER (WHERE stage = 2 AND is_delayed = 0) AS fp,
         count(*) FILTER (WHERE stage <> 2 AND is_delayed = 1) AS fn, count(*) FILTER (WHERE stage <> 2 AND is_delayed = 0) AS tn
  FROM m
  UNION ALL
  SELECT 2,
         count(*) FILTER (WHERE prediction = 1 AND is_severe = 1), count(*) FILTER (WHERE prediction = 1 AND is_severe = 0),
         count(*) FILTER (WHERE prediction <> 1 AND is_severe = 1), count(*) FILTER (WHERE prediction <> 1 AND is_severe = 0)
  FROM m WHERE stage = 2
)
SELECT CAST(stage AS INTEGER) AS stage, tp, fp, fn, tn,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision
FROM c
"""


EVALUATE_PREDICTIONS_SQL = _evaluate_sql()
