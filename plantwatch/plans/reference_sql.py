"""Reference SQL for the jobs, written for DuckDB over the stored tables.

Each constant states, in plain SQL over views named after the tables
(``sensor_data``, ``anomaly_range``, ``anomaly_log``, ``metric_samples``,
``sensor_messages``, ``mqtt_capture``), what one job returns. The tests
run both and compare. Quantiles here are ranked with ``row_number`` over
all values of a group, which is the definition the distributed operator
must reproduce.
"""


def _exact_fit(readings: str, updated_at: str, group: str = "machine_id") -> str:
    """Exact quantile and IQR fits, two rows per group, over a readings query."""
    return f"""
WITH r AS ({readings}),
groups AS (SELECT DISTINCT {group} FROM r),
v AS (SELECT {group}, 'temperature' AS measure, temperature AS x FROM r
      UNION ALL SELECT {group}, 'humidity', humidity FROM r),
f AS (SELECT {group}, measure, x,
             row_number() OVER (PARTITION BY {group}, measure ORDER BY x) AS rn,
             count(*) OVER (PARTITION BY {group}, measure) AS n
      FROM v WHERE isfinite(x)),
q AS (SELECT {group}, measure,
             min(x) FILTER (WHERE rn >= greatest(1, ceil(n * 0.001))) AS q_lo,
             min(x) FILTER (WHERE rn >= greatest(1, ceil(n * 0.999))) AS q_hi,
             min(x) FILTER (WHERE rn >= greatest(1, ceil(n * 0.25))) AS q1,
             min(x) FILTER (WHERE rn >= greatest(1, ceil(n * 0.75))) AS q3
      FROM f GROUP BY ALL),
t AS (SELECT * FROM q WHERE measure = 'temperature'),
h AS (SELECT * FROM q WHERE measure = 'humidity'),
w AS (SELECT g.{group.replace(', ', ', g.')},
             t.q_lo AS t_lo, t.q_hi AS t_hi, t.q1 AS t_q1, t.q3 AS t_q3,
             h.q_lo AS h_lo, h.q_hi AS h_hi, h.q1 AS h_q1, h.q3 AS h_q3
      FROM groups g LEFT JOIN t USING ({group}) LEFT JOIN h USING ({group}))
SELECT {group}, 'quantile' AS method, t_lo AS min_temp, t_hi AS max_temp,
       h_lo AS min_humidity, h_hi AS max_humidity, TIMESTAMP '{updated_at}' AS updated_at FROM w
UNION ALL
SELECT {group}, 'iqr', t_q1 - 10.0 * (t_q3 - t_q1), t_q3 + 10.0 * (t_q3 - t_q1),
       h_q1 - 10.0 * (h_q3 - h_q1), h_q3 + 10.0 * (h_q3 - h_q1), TIMESTAMP '{updated_at}' FROM w
"""


def _upsert(fit: str) -> str:
    """The ranges table after merging ``fit`` into anomaly_range."""
    return f"""
WITH fit AS ({fit}),
top AS (SELECT coalesce(max(id), 0) AS m FROM anomaly_range),
kept AS (
  SELECT c.id, c.machine_id, c.method,
         CASE WHEN f.method IS NULL THEN c.min_temp ELSE f.min_temp END AS min_temp,
         CASE WHEN f.method IS NULL THEN c.max_temp ELSE f.max_temp END AS max_temp,
         CASE WHEN f.method IS NULL THEN c.min_humidity ELSE f.min_humidity END AS min_humidity,
         CASE WHEN f.method IS NULL THEN c.max_humidity ELSE f.max_humidity END AS max_humidity,
         CASE WHEN f.method IS NULL THEN c.updated_at ELSE f.updated_at END AS updated_at
  FROM anomaly_range c LEFT JOIN fit f ON c.machine_id = f.machine_id AND c.method = f.method),
fresh AS (
  SELECT f.* FROM fit f
  WHERE NOT EXISTS (SELECT 1 FROM anomaly_range c WHERE c.machine_id = f.machine_id AND c.method = f.method))
SELECT * FROM kept
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY machine_id, method) AS id,
       machine_id, method, min_temp, max_temp, min_humidity, max_humidity, updated_at
FROM fresh
"""


LOOKBACK_FILTER_SQL = """
SELECT * FROM sensor_data WHERE sent_time >= TIMESTAMP '2026-03-14 00:00:00'
"""

EXACT_FIT_ALL_READINGS_SQL = _exact_fit("SELECT * FROM sensor_data", "2026-03-16 00:00:00")

QUANTILE_BOUNDS_SQL = f"""
SELECT machine_id, min_temp, max_temp, min_humidity, max_humidity, method, updated_at
FROM ({EXACT_FIT_ALL_READINGS_SQL}) WHERE method = 'quantile'
"""

IQR_BOUNDS_SQL = f"""
SELECT machine_id, min_temp, max_temp, min_humidity, max_humidity, method, updated_at
FROM ({EXACT_FIT_ALL_READINGS_SQL}) WHERE method = 'iqr'
"""

BOUNDS_UNION_SQL = f"""
SELECT machine_id, method, min_temp, max_temp, min_humidity, max_humidity, updated_at
FROM ({EXACT_FIT_ALL_READINGS_SQL})
"""

QUARTILES_SQL = """
WITH v AS (SELECT machine_id, 'temperature' AS measure, temperature AS x FROM sensor_data
           UNION ALL SELECT machine_id, 'humidity', humidity FROM sensor_data),
f AS (SELECT machine_id, measure, x,
             row_number() OVER (PARTITION BY machine_id, measure ORDER BY x) AS rn,
             count(*) OVER (PARTITION BY machine_id, measure) AS n
      FROM v WHERE isfinite(x)),
q AS (SELECT machine_id, measure,
             min(x) FILTER (WHERE rn >= greatest(1, ceil(n * 0.25))) AS q1,
             min(x) FILTER (WHERE rn >= greatest(1, ceil(n * 0.75))) AS q3
      FROM f GROUP BY ALL)
SELECT m.machine_id, t.q1 AS q1_temp, t.q3 AS q3_temp, h.q1 AS q1_hum, h.q3 AS q3_hum
FROM (SELECT DISTINCT machine_id FROM sensor_data) m
LEFT JOIN (SELECT * FROM q WHERE measure = 'temperature') t USING (machine_id)
LEFT JOIN (SELECT * FROM q WHERE measure = 'humidity') h USING (machine_id)
"""

BOUNDS_UPSERT_SQL = _upsert(_exact_fit(
    "SELECT * FROM sensor_data WHERE sent_time >= TIMESTAMP '2026-03-14 00:00:00' "
    "AND sent_time < TIMESTAMP '2026-03-15 00:00:00'", "2026-03-15 00:00:00"))

BOUNDS_REFRESH_EXACT_SQL = _upsert(_exact_fit(
    "SELECT * FROM sensor_data WHERE sent_time >= TIMESTAMP '2026-03-14 00:00:00'", "2026-03-15 00:00:00"))

BOUNDS_METHOD_FILTER_SQL = """
SELECT id, machine_id, method, min_temp, max_temp, min_humidity, max_humidity
FROM anomaly_range WHERE method IN ('quantile', 'iqr')
"""

LATEST_BOUNDS_PER_METHOD_SQL = """
SELECT method, id, machine_id, min_temp, max_temp, min_humidity, max_humidity, updated_at
FROM anomaly_range WHERE method IN ('quantile', 'iqr')
QUALIFY row_number() OVER (PARTITION BY method ORDER BY id DESC) = 1
"""

_FLAG = """
CASE WHEN {lo} IS NULL OR {hi} IS NULL OR {x} IS NULL THEN false
     WHEN isnan({x}) OR isnan({lo}) OR isnan({hi}) THEN true
     ELSE NOT ({lo} <= {x} AND {x} <= {hi}) END"""
TEMP_FLAG = _FLAG.format(lo="b.min_temp", hi="b.max_temp", x="r.temperature")
HUM_FLAG = _FLAG.format(lo="b.min_humidity", hi="b.max_humidity", x="r.humidity")

RANGE_FLAGS_SQL = f"""
SELECT r.id AS reading_id, b.id AS bounds_id, {TEMP_FLAG} AS temp_anomaly, {HUM_FLAG} AS hum_anomaly
FROM sensor_data r JOIN anomaly_range b ON r.machine_id = b.machine_id
"""

_MACHINE_PAIRS = f"""
SELECT r.id AS reading_id, b.method, r.machine_id, r.temperature, r.humidity, r.sent_time,
       {TEMP_FLAG} AS temp_anomaly, {HUM_FLAG} AS hum_anomaly
FROM sensor_data r JOIN anomaly_range b ON r.machine_id = b.machine_id
WHERE b.method IN ('quantile', 'iqr')
"""

SCORE_MACHINE_BOUNDS_SQL = f"""
SELECT reading_id, method, machine_id, temp_anomaly, hum_anomaly FROM ({_MACHINE_PAIRS})
"""

ANOMALY_FILTER_SQL = f"""
SELECT * FROM ({_MACHINE_PAIRS}) WHERE temp_anomaly OR hum_anomaly
"""

READING_VERDICTS_SQL = f"""
SELECT reading_id, method, CASE WHEN temp_anomaly OR hum_anomaly THEN 'anomaly' ELSE 'normal' END AS verdict
FROM ({_MACHINE_PAIRS})
"""

SCORE_GLOBAL_BOUNDS_SQL = f"""
WITH b AS ({LATEST_BOUNDS_PER_METHOD_SQL})
SELECT r.id AS reading_id, b.method, b.id AS bounds_id, b.machine_id AS bounds_machine_id,
       {TEMP_FLAG} AS temp_anomaly, {HUM_FLAG} AS hum_anomaly
FROM sensor_data r CROSS JOIN b
"""

FITTED_DAY_ANOMALIES_SQL = f"""
WITH b AS ({_exact_fit("SELECT * FROM sensor_data WHERE sent_time >= TIMESTAMP '2026-03-08 00:00:00' "
                       "AND sent_time < TIMESTAMP '2026-03-09 00:00:00'", "2026-03-09 00:00:00")}),
p AS (
  SELECT r.id AS reading_id, b.method, r.machine_id, r.temperature, r.humidity, r.sent_time,
         {TEMP_FLAG} AS temp_anomaly, {HUM_FLAG} AS hum_anomaly
  FROM sensor_data r JOIN b ON r.machine_id = b.machine_id
  WHERE r.sent_time >= TIMESTAMP '2026-03-09 00:00:00')
SELECT * FROM p WHERE temp_anomaly OR hum_anomaly
"""

WALK_FORWARD_SCORING_SQL = f"""
WITH train AS (
  SELECT *, CAST(sent_time AS DATE) + 1 AS day FROM sensor_data
  WHERE sent_time >= TIMESTAMP '2026-03-02 00:00:00' AND sent_time < TIMESTAMP '2026-03-15 00:00:00'),
b AS ({_exact_fit("SELECT * FROM train", "2026-03-03 00:00:00", group="machine_id, day")}),
p AS (
  SELECT CAST(r.sent_time AS DATE) AS day, r.id AS reading_id, b.method,
         {TEMP_FLAG} AS temp_anomaly, {HUM_FLAG} AS hum_anomaly
  FROM sensor_data r JOIN b ON r.machine_id = b.machine_id AND CAST(r.sent_time AS DATE) = b.day
  WHERE r.sent_time >= TIMESTAMP '2026-03-03 00:00:00' AND r.sent_time < TIMESTAMP '2026-03-16 00:00:00')
SELECT * FROM p WHERE temp_anomaly OR hum_anomaly
"""

ENVELOPES_SQL = """
SELECT topic, partition, "offset", value, parsed,
       json_extract_string(jo, '$.machine_id') AS machine_id,
       json_extract_string(jo, '$.topic') AS env_topic,
       json_extract_string(jo, '$.mqtt_msg') AS mqtt_msg,
       json_extract_string(jo, '$.sent_time') AS sent_time,
       coalesce(json_exists(jo, '$.sent_time'), false) AS has_sent_time
FROM (SELECT *, CASE WHEN parsed THEN jv END AS jo
      FROM (SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS parsed
            FROM (SELECT *, CASE WHEN json_valid(j) THEN j END AS jv
                  FROM (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value,
                               decode(value) AS j
                        FROM sensor_messages))))
"""

ENVELOPE_PARSE_SQL = f"""
SELECT topic, partition, "offset", parsed, machine_id, env_topic, mqtt_msg, sent_time FROM ({ENVELOPES_SQL})
"""

PAYLOAD_REQUIRED_SQL = f"""
SELECT topic, partition, "offset", mqtt_msg FROM ({ENVELOPES_SQL}) WHERE parsed AND mqtt_msg IS NOT NULL
"""

_HEX = f"""
SELECT *, CASE WHEN hex_reason IS NULL THEN decode(unhex(mqtt_msg)) END AS payload
FROM (SELECT *, CASE WHEN NOT regexp_full_match(mqtt_msg, '([0-9a-fA-F]{{2}})*') THEN 'bad_hex'
                     WHEN regexp_matches(mqtt_msg, '^(..)*[89a-fA-F]') THEN 'non_ascii' END AS hex_reason
      FROM ({ENVELOPES_SQL}))
"""

PAYLOAD_HEX_DECODE_SQL = f"""
SELECT topic, partition, "offset", payload, hex_reason AS reason FROM ({_HEX})
WHERE parsed AND mqtt_msg IS NOT NULL
"""

_NUMBER = r"(?i)([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf(inity)?)"

_TOKENS = f"""
SELECT *, CASE WHEN len(tok) <> 2 THEN 'bad_token_count'
               WHEN NOT (regexp_full_match(tok[1], '{_NUMBER}') AND regexp_full_match(tok[2], '{_NUMBER}'))
               THEN 'bad_number' END AS num_reason
FROM (SELECT *, regexp_extract_all(payload, '[^\\x09-\\x0D\\x1C-\\x20]+') AS tok FROM ({_HEX}))
"""

PAYLOAD_PARSE_SQL = f"""
SELECT topic, partition, "offset",
       CASE WHEN num_reason IS NULL THEN CAST(tok[1] AS DOUBLE) END AS temperature,
       CASE WHEN num_reason IS NULL THEN CAST(tok[2] AS DOUBLE) END AS humidity,
       num_reason AS reason
FROM ({_TOKENS}) WHERE parsed AND mqtt_msg IS NOT NULL AND hex_reason IS NULL
"""

_SENT = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"

SENT_TIME_CODEC_SQL = f"""
SELECT topic, partition, "offset", sent_time AS text, parsed_time AS parsed,
       strftime(parsed_time, '%Y-%m-%dT%H:%M:%S.%f') AS formatted
FROM (SELECT *, CASE WHEN regexp_full_match(sent_time, '{_SENT}') THEN TRY_CAST(sent_time AS TIMESTAMP) END
                AS parsed_time
      FROM ({ENVELOPES_SQL}) WHERE parsed AND has_sent_time)
"""

DECODED_SQL = f"""
SELECT topic, partition, "offset", value,
       CASE WHEN reason IS NULL THEN machine_id END AS machine_id,
       CASE WHEN reason IS NULL THEN CAST(tok[1] AS DOUBLE) END AS temperature,
       CASE WHEN reason IS NULL THEN CAST(tok[2] AS DOUBLE) END AS humidity,
       CASE WHEN reason IS NULL THEN t END AS sent_time,
       reason
FROM (SELECT *, CASE WHEN NOT parsed THEN 'bad_json'
                     WHEN mqtt_msg IS NULL THEN 'missing_payload'
                     WHEN hex_reason IS NOT NULL THEN hex_reason
                     WHEN num_reason IS NOT NULL THEN num_reason
                     WHEN machine_id IS NULL THEN 'missing_machine'
                     WHEN t IS NULL THEN 'bad_time' END AS reason
      FROM (SELECT *, CASE WHEN regexp_full_match(sent_time, '{_SENT}') THEN TRY_CAST(sent_time AS TIMESTAMP) END AS t
            FROM ({_TOKENS})))
"""

STREAM_INGEST_SQL = f"""
SELECT topic, partition, "offset", machine_id, temperature, humidity, sent_time, reason FROM ({DECODED_SQL})
"""

REJECT_SINK_SQL = f"""
SELECT topic, partition, "offset", value, reason FROM ({DECODED_SQL}) WHERE reason IS NOT NULL
"""

STREAM_SINK_RETRY_SQL = f"""
SELECT topic, partition, "offset", machine_id, temperature, humidity, sent_time FROM ({DECODED_SQL})
WHERE reason IS NULL
"""

INGEST_RECONCILIATION_SQL = f"""
WITH outcomes AS (
  SELECT topic, partition, coalesce(reason, 'accepted') AS outcome, count(*) AS records
  FROM ({DECODED_SQL}) GROUP BY ALL),
copies AS (
  SELECT topic, partition, 'replayed_copy' AS outcome, sum(n - 1) AS records
  FROM (SELECT topic, partition, "offset", count(*) AS n FROM sensor_messages GROUP BY ALL) GROUP BY ALL)
SELECT topic, partition, outcome, CAST(records AS BIGINT) AS records
FROM (SELECT * FROM outcomes UNION ALL SELECT * FROM copies) WHERE records > 0
"""

TABLE_CONFORM_SQL = """
SELECT 'sensor_data' AS table_name, id AS row_id, 'id_null' AS rule FROM sensor_data WHERE id IS NULL
UNION ALL SELECT 'sensor_data', id, 'id_repeated' FROM sensor_data
  WHERE id IN (SELECT id FROM sensor_data GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'sensor_data', id, 'machine_null' FROM sensor_data WHERE machine_id IS NULL
UNION ALL SELECT 'anomaly_range', id, 'id_null' FROM anomaly_range WHERE id IS NULL
UNION ALL SELECT 'anomaly_range', id, 'id_repeated' FROM anomaly_range
  WHERE id IN (SELECT id FROM anomaly_range GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'anomaly_range', a.id, 'key_repeated' FROM anomaly_range a
  JOIN (SELECT machine_id, method FROM anomaly_range WHERE machine_id IS NOT NULL AND method IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) k USING (machine_id, method)
UNION ALL SELECT 'anomaly_log', id, 'id_null' FROM anomaly_log WHERE id IS NULL
UNION ALL SELECT 'anomaly_log', id, 'id_repeated' FROM anomaly_log
  WHERE id IN (SELECT id FROM anomaly_log GROUP BY id HAVING count(*) > 1)
"""

READINGS_JDBC_SCAN_SQL = "SELECT * FROM sensor_data"

_RANGE = "sent_time BETWEEN TIMESTAMP '2026-03-09 00:00:00' AND TIMESTAMP '2026-03-12 00:00:00'"

TEMPERATURE_SERIES_SQL = f"""
SELECT sent_time AS time, temperature AS value, machine_id FROM sensor_data
WHERE machine_id = 'chiller-000000' AND {_RANGE}
"""

HUMIDITY_SERIES_SQL = f"""
SELECT sent_time AS time, humidity AS value, machine_id FROM sensor_data
WHERE machine_id = 'chiller-000000' AND {_RANGE}
"""

TEMPERATURE_ANOMALY_POINTS_SQL = f"""
SELECT sent_time AS time, temperature AS value, machine_id || ' (anomaly)' AS metric FROM anomaly_log
WHERE machine_id = 'chiller-000000' AND temp_anomaly AND {_RANGE}
"""

HUMIDITY_ANOMALY_POINTS_SQL = f"""
SELECT sent_time AS time, humidity AS value, machine_id || ' (anomaly)' AS metric FROM anomaly_log
WHERE machine_id = 'chiller-000000' AND hum_anomaly AND {_RANGE}
"""

SERIES_OVERLAY_SQL = f"""
SELECT time, value, machine_id AS metric FROM ({TEMPERATURE_SERIES_SQL})
UNION ALL SELECT time, value, metric FROM ({TEMPERATURE_ANOMALY_POINTS_SQL})
"""

SENSOR_DASHBOARD_PANELS_SQL = f"""
SELECT 'temperature' AS panel, machine_id AS series, sent_time AS time, temperature AS value FROM sensor_data WHERE {_RANGE}
UNION ALL SELECT 'humidity', machine_id, sent_time, humidity FROM sensor_data WHERE {_RANGE}
UNION ALL SELECT 'temperature', machine_id || ' (anomaly)', sent_time, temperature FROM anomaly_log
  WHERE temp_anomaly AND {_RANGE}
UNION ALL SELECT 'humidity', machine_id || ' (anomaly)', sent_time, humidity FROM anomaly_log
  WHERE hum_anomaly AND {_RANGE}
"""

METRIC_SELECT_SQL = """
SELECT * FROM metric_samples
WHERE metric = 'kafka_topic_partition_current_offset'
  AND NOT regexp_full_match(coalesce(labels['topic'], ''), '__.*')
"""

# Some stored NaNs carry a payload DuckDB's isnan() misses, so the text form is tested too.
_NOT_NAN = "NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan%')"

_ONCE = """
SELECT metric, labels, ts, max(value) AS value FROM metric_samples
WHERE metric IN ({metrics}) AND """ + _NOT_NAN + """ {extra} GROUP BY metric, labels, ts
"""


def _rates(samples: str) -> str:
    """Trailing-minute counter rates on the 15 s grid over a samples query."""
    return f"""
WITH s AS ({samples}),
e AS (SELECT s.*, epoch_us(ts) AS us,
             (epoch_us(ts) // 15000000) * 15000000 + 15000000 * k AS end_us
      FROM s CROSS JOIN range(1, 5) r(k)),
d AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels, end_us ORDER BY us) AS prev FROM e),
g AS (SELECT metric, labels, end_us, count(*) AS n, max(us) - min(us) AS span,
             sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END) AS total
      FROM d GROUP BY metric, labels, end_us)
SELECT metric, labels, make_timestamp(end_us) AS ts, total / (span / 1000000.0) AS rate FROM g WHERE n >= 2
"""


COUNTER_RATE_SQL = _rates(_ONCE.format(
    metrics="'container_cpu_usage_seconds_total', 'kafka_topic_partition_current_offset'", extra=""))

HOST_CPU_PERCENT_SQL = f"""
SELECT labels['instance'] AS instance, labels['cpu'] AS cpu, ts, rate * 100 AS percent
FROM ({_rates(_ONCE.format(metrics="'container_cpu_usage_seconds_total'", extra="AND labels['id'] = '/'"))})
"""

HOST_MEMORY_MB_SQL = f"""
SELECT labels['instance'] AS instance, ts, value / 1024 / 1024 AS mb
FROM ({_ONCE.format(metrics="'container_memory_usage_bytes'", extra="AND labels['id'] = '/'")})
"""

TOPIC_MESSAGE_RATE_SQL = f"""
SELECT labels['topic'] AS topic, ts, sum(rate) AS rate
FROM ({_rates(_ONCE.format(metrics="'kafka_topic_partition_current_offset'",
                           extra="AND NOT regexp_full_match(coalesce(labels['topic'], ''), '__.*')"))})
GROUP BY ALL
"""

CONSUMER_LAG_SQL = f"""
SELECT labels['consumergroup'] AS consumergroup, labels['topic'] AS topic, labels['partition'] AS partition,
       labels['instance'] AS instance, ts, value AS lag
FROM ({_ONCE.format(metrics="'kafka_consumergroup_lag'", extra="")})
"""


def _cooldown(rows: str, clock: str, ties: str = "id") -> str:
    """Alerting rows of a recursive replay of the one-hour rule on ``clock``."""
    same_key = ("{a}.machine_id IS NOT DISTINCT FROM {b}.machine_id "
                "AND {a}.method IS NOT DISTINCT FROM {b}.method")
    return f"""
WITH RECURSIVE o AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, method ORDER BY {clock}, {ties}) AS rn
  FROM ({rows}) WHERE {clock} IS NOT NULL),
p AS (
  SELECT o.*, (SELECT min(o2.rn) FROM o o2 WHERE {same_key.format(a="o2", b="o")}
                 AND o2.{clock} >= o.{clock} + INTERVAL 3600 SECOND) AS nxt
  FROM o),
a AS (
  SELECT machine_id, method, rn, nxt FROM p WHERE rn = 1
  UNION ALL
  SELECT p.machine_id, p.method, p.rn, p.nxt FROM a JOIN p ON {same_key.format(a="p", b="a")} AND p.rn = a.nxt)
SELECT p.* EXCLUDE (rn, nxt) FROM p JOIN a ON {same_key.format(a="p", b="a")} AND p.rn = a.rn
"""


ALERT_COOLDOWN_SQL = f"""
SELECT id AS log_id, machine_id, method, sent_time FROM ({_cooldown("SELECT * FROM anomaly_log", "sent_time")})
"""

ALERT_STATE_EXPIRY_SQL = f"""
SELECT coalesce(machine_id, 'null') || '::' || coalesce(method, 'null') AS alert_key, machine_id, method, max(created_at) AS last_alert
FROM ({_cooldown("SELECT * FROM anomaly_log WHERE created_at <= TIMESTAMP '2026-03-15 12:00:00'", "created_at")})
GROUP BY ALL HAVING max(created_at) >= TIMESTAMP '2026-03-14 12:00:00'
"""


def _two_decimals(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'null' WHEN isnan({x}) THEN 'NaN' "
            f"WHEN {x} = 'infinity'::DOUBLE THEN 'Infinity' WHEN {x} = '-infinity'::DOUBLE THEN '-Infinity' "
            f"ELSE CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR) END")


_RENDER = f"""
SELECT id AS log_id, coalesce(machine_id, 'null') || '::' || coalesce(method, 'null') AS alert_key,
       '[Anomaly alert] ' || coalesce(upper(method), 'null') || ' - machine_id: ' || coalesce(machine_id, 'null')
         AS subject,
       'method: ' || coalesce(method, 'null') || chr(10) || 'machine_id: ' || coalesce(machine_id, 'null') || chr(10)
       || 'temperature: ' || {_two_decimals("temperature")} || chr(10)
       || 'humidity: ' || {_two_decimals("humidity")} || chr(10)
       || 'sent_time: ' || coalesce(strftime(sent_time, '%Y-%m-%d %H:%M:%S.%f'), 'null') AS body,
       created_at
FROM {{rows}}
"""

ALERT_RENDER_SQL = f"""
SELECT log_id, alert_key, subject, body FROM ({_RENDER.format(rows="anomaly_log")})
"""

ALERT_OUTBOX_SINK_SQL = f"""
SELECT log_id, alert_key, 'alerts@plant.invalid' AS sender, 'oncall@plant.invalid' AS receiver, subject, body,
       created_at AS alert_time
FROM ({_RENDER.format(rows="(" + _cooldown("SELECT * FROM anomaly_log", "created_at") + ")")})
"""

STREAM_ALERT_COOLDOWN_SQL = f"""
SELECT id AS log_id, coalesce(machine_id, 'null') || '::' || coalesce(method, 'null') AS alert_key, machine_id, method, created_at AS alert_time,
       temperature, humidity, sent_time
FROM ({_cooldown("SELECT * FROM anomaly_log", "created_at")})
"""

STREAM_SCORE_SQL = ANOMALY_FILTER_SQL

STREAM_SCORE_GLOBAL_SQL = f"""
WITH b AS ({LATEST_BOUNDS_PER_METHOD_SQL}),
p AS (SELECT r.id AS reading_id, b.method, b.id AS bounds_id, r.machine_id, r.temperature, r.humidity, r.sent_time,
             {TEMP_FLAG} AS temp_anomaly, {HUM_FLAG} AS hum_anomaly
      FROM sensor_data r CROSS JOIN b)
SELECT * FROM p WHERE temp_anomaly OR hum_anomaly
"""

EVENT_STREAM_SOURCE_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value, timestamp FROM sensor_messages
"""

_PROCESSOR_FLAGGED = f"""
WITH d AS ({DECODED_SQL}),
t AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp FROM sensor_messages),
r AS (SELECT d.*, t.timestamp FROM d JOIN t USING (topic, partition, "offset") WHERE d.reason IS NULL),
p AS (SELECT r.topic, r.partition, r."offset", r.timestamp, b.method, r.machine_id, r.temperature, r.humidity,
             r.sent_time, {TEMP_FLAG} AS temp_anomaly, {HUM_FLAG} AS hum_anomaly
      FROM r JOIN anomaly_range b ON r.machine_id = b.machine_id WHERE b.method IN ('quantile', 'iqr'))
SELECT * FROM p WHERE temp_anomaly OR hum_anomaly
"""

SENSOR_EVENT_PROCESSOR_SQL = f"""
WITH f AS ({_PROCESSOR_FLAGGED}),
a AS ({_cooldown(_PROCESSOR_FLAGGED, "timestamp", 'partition, "offset"')})
SELECT f.topic, f.partition, f."offset", f.method, f.machine_id, f.temperature, f.humidity, f.sent_time,
       f.temp_anomaly, f.hum_anomaly,
       EXISTS (SELECT 1 FROM a WHERE a.topic = f.topic AND a.partition = f.partition AND a."offset" = f."offset"
               AND a.method = f.method) AS alerted
FROM f
"""

CAPTURE_TOPIC_FILTER_SQL = """
SELECT frame_time, mqtt_topic, mqtt_msg FROM mqtt_capture WHERE mqtt_topic = 'Temperature_and_Humidity'
"""

CAPTURE_PROJECT_FILL_SQL = """
SELECT coalesce(mqtt_topic, 'null') AS topic, coalesce(mqtt_msg, 'null') AS mqtt_msg FROM mqtt_capture
"""

ENVELOPE_BUILD_SQL = """
SELECT 'press-000007' AS machine_id, mqtt_topic AS topic, coalesce(mqtt_msg, 'null') AS mqtt_msg,
       '2026-03-20T12:00:00.500000' AS sent_time
FROM mqtt_capture WHERE mqtt_topic = 'Temperature_and_Humidity'
"""

_FRAME = r"([A-Z][a-z]{2}) (\d{1,2}), (\d{4}) (\d{2}:\d{2}:\d{2})(\.(\d+))? UTC"

CAPTURE_BACKFILL_SQL = f"""
WITH c AS (
  SELECT coalesce(mqtt_msg, 'null') AS m, frame_time FROM mqtt_capture WHERE mqtt_topic = 'Temperature_and_Humidity'),
h AS (
  SELECT *, CASE WHEN NOT regexp_full_match(m, '([0-9a-fA-F]{{2}})*') THEN 'bad_hex'
                 WHEN regexp_matches(m, '^(..)*[89a-fA-F]') THEN 'non_ascii' END AS hex_reason FROM c),
t AS (
  SELECT *, regexp_extract_all(CASE WHEN hex_reason IS NULL THEN decode(unhex(m)) END,
                               '[^\x09-\x0D\x1C-\x20]+') AS tok FROM h),
n AS (
  SELECT *, coalesce(hex_reason, CASE WHEN len(tok) <> 2 THEN 'bad_token_count'
               WHEN NOT (regexp_full_match(tok[1], '{_NUMBER}') AND regexp_full_match(tok[2], '{_NUMBER}'))
               THEN 'bad_number' END) AS reason FROM t)
SELECT 'press-000007' AS machine_id, m AS mqtt_msg,
       CASE WHEN reason IS NULL THEN CAST(tok[1] AS DOUBLE) END AS temperature,
       CASE WHEN reason IS NULL THEN CAST(tok[2] AS DOUBLE) END AS humidity,
       CASE WHEN regexp_full_match(frame_time, '{_FRAME}') THEN TRY_CAST(
         regexp_extract(frame_time, '{_FRAME}', 3) || '-' ||
         lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                 regexp_extract(frame_time, '{_FRAME}', 1)) AS VARCHAR), 2, '0') || '-' ||
         lpad(regexp_extract(frame_time, '{_FRAME}', 2), 2, '0') || ' ' ||
         regexp_extract(frame_time, '{_FRAME}', 4) || '.' ||
         rpad(substr(regexp_extract(frame_time, '{_FRAME}', 6), 1, 6), 6, '0') AS TIMESTAMP) END AS sent_time,
       reason
FROM n
"""

MACHINE_DAILY_HEALTH_SQL = """
WITH s AS (SELECT machine_id, CAST(sent_time AS DATE) AS day, count(*) AS readings
           FROM sensor_data WHERE sent_time IS NOT NULL GROUP BY ALL),
l AS (SELECT machine_id, CAST(sent_time AS DATE) AS day,
             count(*) FILTER (WHERE method = 'quantile') AS quantile_anomalies,
             count(*) FILTER (WHERE method = 'iqr') AS iqr_anomalies
      FROM anomaly_log WHERE sent_time IS NOT NULL GROUP BY ALL)
SELECT machine_id, day, coalesce(readings, 0) AS readings, coalesce(quantile_anomalies, 0) AS quantile_anomalies,
       coalesce(iqr_anomalies, 0) AS iqr_anomalies
FROM s FULL OUTER JOIN l USING (machine_id, day)
"""

ALERT_BURST_SUMMARY_SQL = f"""
WITH a AS ({_cooldown("SELECT * FROM anomaly_log", "sent_time")}),
r AS (SELECT * FROM anomaly_log WHERE sent_time IS NOT NULL),
g AS (SELECT a.id AS alert, count(r.id) AS suppressed, max(r.sent_time) AS last_suppressed
      FROM a LEFT JOIN r ON r.machine_id IS NOT DISTINCT FROM a.machine_id AND r.method IS NOT DISTINCT FROM a.method
        AND (r.sent_time > a.sent_time OR (r.sent_time = a.sent_time AND r.id > a.id))
        AND r.sent_time < a.sent_time + INTERVAL 3600 SECOND
      GROUP BY a.id)
SELECT a.id AS log_id, a.machine_id, a.method, a.sent_time, g.suppressed, g.last_suppressed
FROM a JOIN g ON g.alert = a.id
"""

BOUNDS_DRIFT_SQL = f"""
WITH runs AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2026-03-03 00:00:00', TIMESTAMP '2026-03-16 00:00:00', INTERVAL 5 MINUTE))
                          AS TIMESTAMP) AS as_of),
f AS ({_exact_fit("SELECT s.*, as_of FROM sensor_data s JOIN runs ON sent_time >= as_of - INTERVAL 1 DAY AND sent_time < as_of",
                  "2026-03-16 00:00:00", group="machine_id, as_of")})
SELECT as_of, machine_id, method, lag(as_of) OVER w AS previous_as_of, min_temp - lag(min_temp) OVER w AS min_temp_shift,
       max_temp - lag(max_temp) OVER w AS max_temp_shift, min_humidity - lag(min_humidity) OVER w AS min_humidity_shift,
       max_humidity - lag(max_humidity) OVER w AS max_humidity_shift
FROM f WINDOW w AS (PARTITION BY machine_id, method ORDER BY as_of)
"""

CONSUMER_TIME_LAG_SQL = f"""
WITH s AS (SELECT *, coalesce(labels['instance'], '') AS instance, coalesce(labels['topic'], '') AS topic,
                  coalesce(labels['partition'], '') AS partition, coalesce(labels['consumergroup'], '') AS consumergroup
           FROM metric_samples WHERE {_NOT_NAN}),
h AS (SELECT instance, topic, partition, ts, max(value) AS head FROM s
      WHERE metric = 'kafka_topic_partition_current_offset' GROUP BY ALL),
d AS (SELECT *, head < lag(head) OVER (PARTITION BY instance, topic, partition ORDER BY ts) AS fell FROM h),
e AS (SELECT *, count(*) FILTER (WHERE fell) OVER (PARTITION BY instance, topic, partition ORDER BY ts) AS start FROM d),
l AS (SELECT consumergroup, instance, topic, partition, ts, max(value) AS lag FROM s
      WHERE metric = 'kafka_consumergroup_lag' GROUP BY ALL),
n AS (SELECT l.*, e.start, e.head - l.lag AS read_to
      FROM l ASOF LEFT JOIN e ON l.instance = e.instance AND l.topic = e.topic AND l.partition = e.partition AND l.ts >= e.ts)
SELECT n.consumergroup, n.instance, n.topic, n.partition, n.ts, n.lag,
       CASE WHEN n.lag <= 0 THEN 0 ELSE epoch_us(n.ts - max(e.ts)) / 1e6 END AS waited_s
FROM n LEFT JOIN e ON n.instance = e.instance AND n.topic = e.topic AND n.partition = e.partition AND n.start = e.start
                  AND e.ts <= n.ts AND e.head <= n.read_to
GROUP BY n.consumergroup, n.instance, n.topic, n.partition, n.ts, n.lag
"""

_DAY_TRAIN = """SELECT *, CAST(sent_time AS DATE) + 1 AS day FROM sensor_data
  WHERE sent_time >= TIMESTAMP '2026-03-02 00:00:00' AND sent_time < TIMESTAMP '2026-03-15 00:00:00'"""

JOINT_OUTLIERS_SQL = f"""
WITH train AS ({_DAY_TRAIN}),
b AS (SELECT * FROM ({_exact_fit("SELECT * FROM train", "2026-03-03 00:00:00", group="machine_id, day")}) WHERE method = 'iqr'),
fit AS (
  SELECT machine_id, day, avg(temperature) AS mt, avg(humidity) AS mh, stddev_samp(temperature) AS st,
         stddev_samp(humidity) AS sh, corr(temperature, humidity) AS r
  FROM train JOIN b USING (machine_id, day)
  WHERE isfinite(temperature) AND isfinite(humidity) AND temperature BETWEEN min_temp AND max_temp
    AND humidity BETWEEN min_humidity AND max_humidity
  GROUP BY ALL HAVING count(*) >= 30 AND min(temperature) < max(temperature) AND min(humidity) < max(humidity)),
u AS (
  SELECT id AS reading_id, d.machine_id, sent_time, temperature, humidity, r, (temperature - mt) / st AS u, (humidity - mh) / sh AS v
  FROM sensor_data d JOIN fit ON d.machine_id = fit.machine_id AND CAST(sent_time AS DATE) = day
  WHERE isfinite(temperature) AND isfinite(humidity) AND 1 - r * r >= 1e-9)
SELECT reading_id, machine_id, sent_time, temperature, humidity, (u*u - 2*r*u*v + v*v) / (1 - r*r) AS distance
FROM u WHERE (u*u - 2*r*u*v + v*v) / (1 - r*r) > 13.8155
"""

RANGE_SETTINGS_BACKTEST_SQL = f"""
WITH RECURSIVE train AS ({_DAY_TRAIN}),
v AS (SELECT machine_id, day, 't' AS measure, temperature AS x FROM train UNION ALL SELECT machine_id, day, 'h', humidity FROM train),
f AS (SELECT *, row_number() OVER (PARTITION BY machine_id, day, measure ORDER BY x) AS rn,
             count(*) OVER (PARTITION BY machine_id, day, measure) AS n FROM v WHERE isfinite(x)),
p AS (SELECT unnest([0.001, 0.005, 0.01, 0.05]) AS p),
q AS (SELECT machine_id, day, measure, 'quantile' AS method, CAST(p AS DOUBLE) AS setting,
             min(x) FILTER (WHERE rn >= greatest(1, ceil(n * p))) AS lo, min(x) FILTER (WHERE rn >= greatest(1, ceil(n * (1 - p)))) AS hi
      FROM f, p GROUP BY ALL
      UNION ALL
      SELECT machine_id, day, measure, 'iqr', k, q1 - k * (q3 - q1), q3 + k * (q3 - q1)
      FROM (SELECT machine_id, day, measure, min(x) FILTER (WHERE rn >= greatest(1, ceil(n * 0.25))) AS q1,
                   min(x) FILTER (WHERE rn >= greatest(1, ceil(n * 0.75))) AS q3 FROM f GROUP BY ALL),
           (SELECT CAST(unnest([1.5, 3, 5, 10]) AS DOUBLE) AS k)),
s AS (SELECT DISTINCT machine_id, day, method, setting FROM (SELECT DISTINCT machine_id, day FROM train),
             (SELECT DISTINCT method, setting FROM q)),
b AS (SELECT s.*, t.lo AS min_temp, t.hi AS max_temp, h.lo AS min_humidity, h.hi AS max_humidity
      FROM s LEFT JOIN (SELECT * FROM q WHERE measure = 't') t USING (machine_id, day, method, setting)
             LEFT JOIN (SELECT * FROM q WHERE measure = 'h') h USING (machine_id, day, method, setting)),
r AS (SELECT r.id, r.machine_id, r.sent_time, b.method, b.setting, {TEMP_FLAG} OR {HUM_FLAG} AS flag
      FROM sensor_data r JOIN b ON r.machine_id = b.machine_id AND CAST(r.sent_time AS DATE) = b.day),
k AS (SELECT DISTINCT machine_id, method, setting, sent_time FROM r WHERE flag),
a AS (SELECT machine_id, method, setting, min(sent_time) AS sent_time FROM k GROUP BY ALL
      UNION ALL
      SELECT machine_id, method, setting, next FROM (
        SELECT a.machine_id, a.method, a.setting, (
          SELECT min(k.sent_time) FROM k WHERE k.machine_id = a.machine_id AND k.method = a.method AND k.setting = a.setting
            AND k.sent_time >= a.sent_time + INTERVAL 1 HOUR) AS next FROM a) WHERE next IS NOT NULL),
c AS (SELECT machine_id, method, setting, count(*) AS alerts FROM a GROUP BY ALL)
SELECT r.machine_id, r.method, r.setting, count(*) AS scored, count(*) FILTER (WHERE flag) AS flagged, coalesce(max(alerts), 0) AS alerts
FROM r LEFT JOIN c USING (machine_id, method, setting) GROUP BY ALL
"""

READINGS_ROLLUP_SQL = """
SELECT level, machine_id, CAST(date_trunc(level, sent_time) AS TIMESTAMP) AS start, count(*) AS readings,
       count(*) FILTER (WHERE isfinite(temperature)) AS temp_values, min(temperature) FILTER (WHERE isfinite(temperature)) AS min_temp,
       max(temperature) FILTER (WHERE isfinite(temperature)) AS max_temp, avg(temperature) FILTER (WHERE isfinite(temperature)) AS mean_temp,
       count(*) FILTER (WHERE isfinite(humidity)) AS hum_values, min(humidity) FILTER (WHERE isfinite(humidity)) AS min_humidity,
       max(humidity) FILTER (WHERE isfinite(humidity)) AS max_humidity, avg(humidity) FILTER (WHERE isfinite(humidity)) AS mean_humidity
FROM sensor_data, (SELECT unnest(['minute', 'hour', 'day']) AS level) WHERE sent_time IS NOT NULL GROUP BY ALL
"""
