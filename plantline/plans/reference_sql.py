"""Reference SQL for DuckDB over the stored tables (each registered as a view
under its table name, session time zone UTC).

The tests check the Spark jobs against these statements, which use a
different formulation: correlated subqueries where the jobs use windows,
scalar subqueries where they use conditional aggregates. Each constant is
named for what it computes; ``ALL`` maps job names to them.
"""

# Typed long readings: the earliest delivery of each msg_id whose body is a
# JSON object; fraction digits beyond microseconds are cut, not rounded.
READINGS_CTE = r"""
raw_objects AS (
    SELECT msg_id, enqueued_at, body
    FROM tag_messages
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
first_delivery AS (
    SELECT * FROM raw_objects
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_at) = 1
),
readings AS (
    SELECT
        msg_id,
        enqueued_at,
        CASE WHEN json_type(body, '$.Value.SourceTimestamp') = 'VARCHAR' THEN
            try_cast(regexp_replace(json_extract_string(body, '$.Value.SourceTimestamp'),
                                    '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)
        END AS source_timestamp,
        json_extract_string(body, '$.NodeId') AS node_id,
        json_extract_string(body, '$.EndpointUrl') AS endpoint_url,
        json_extract_string(body, '$.ApplicationUri') AS application_uri,
        json_extract_string(body, '$.DisplayName') AS display_name,
        CASE WHEN json_type(body, '$.Value.Value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
             THEN CAST(json_extract(body, '$.Value.Value') AS DOUBLE) END AS value,
        CASE WHEN json_type(body, '$.Value.Value') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'BOOLEAN')
             THEN json_extract_string(body, '$.Value.Value') END AS value_text
    FROM first_delivery
)
"""

PARSED_TAG_READINGS = f"WITH {READINGS_CTE} SELECT * FROM readings"


def _latest_tag_value(tag: str, minutes: int = 3) -> str:
    return f"""(
        SELECT CASE WHEN r.source_timestamp - p.source_timestamp <= INTERVAL {minutes} MINUTE THEN p.value END
        FROM readings p
        WHERE p.application_uri = r.application_uri
          AND p.display_name = '{tag}'
          AND (p.source_timestamp < r.source_timestamp
               OR (p.source_timestamp = r.source_timestamp AND p.msg_id < r.msg_id))
        ORDER BY p.source_timestamp DESC, p.msg_id DESC
        LIMIT 1)"""


# Three-minute snapshot by correlated subquery: per reading and tag, the
# latest strictly earlier reading of the tag on the same device.
TAG_SNAPSHOT_BY_SUBQUERY = f"""
WITH {READINGS_CTE}
SELECT r.msg_id, r.source_timestamp, r.node_id, r.application_uri,
       {_latest_tag_value('DipData')} AS DipData,
       {_latest_tag_value('SpikeData')} AS SpikeData,
       {_latest_tag_value('RandomSignedInt32')} AS RandomSignedInt32
FROM readings r
"""

COMPLETE_SNAPSHOT_ROWS_BY_SUBQUERY = f"""
SELECT * FROM ({TAG_SNAPSHOT_BY_SUBQUERY}) s
WHERE DipData IS NOT NULL AND SpikeData IS NOT NULL AND RandomSignedInt32 IS NOT NULL
"""

PREVIOUS_SPIKE_BY_SUBQUERY = f"""
WITH {READINGS_CTE},
prev AS (
    SELECT r.msg_id, r.application_uri, r.source_timestamp,
        (SELECT p.msg_id FROM readings p
         WHERE p.application_uri = r.application_uri AND p.display_name = 'SpikeData'
           AND (p.source_timestamp < r.source_timestamp
                OR (p.source_timestamp = r.source_timestamp AND p.msg_id < r.msg_id))
         ORDER BY p.source_timestamp DESC, p.msg_id DESC LIMIT 1) AS cand
    FROM readings r
)
SELECT prev.msg_id, prev.application_uri, prev.source_timestamp,
       CASE WHEN ok THEN c.msg_id END AS prev_msg_id,
       CASE WHEN ok THEN c.source_timestamp END AS prev_timestamp,
       CASE WHEN ok THEN c.value END AS prev_value
FROM prev
LEFT JOIN readings c ON c.msg_id = prev.cand,
LATERAL (SELECT prev.source_timestamp - c.source_timestamp <= INTERVAL 3 MINUTE AS ok)
"""

DEVICE_READING_COUNTS = f"""
WITH {READINGS_CTE}
SELECT min(application_uri) AS application_uri, count(*) AS n_readings
FROM readings WHERE application_uri IS NOT NULL
GROUP BY lower(rtrim(application_uri))
"""

BUSIEST_DEVICE_READINGS = f"""
WITH {READINGS_CTE}
SELECT msg_id, application_uri, source_timestamp, display_name, value
FROM readings WHERE lower(rtrim(application_uri)) = 'urn:works-000:cell-01'
"""

NEWEST_THOUSAND_READINGS = f"""
WITH {READINGS_CTE}
SELECT CAST(row_number() OVER (ORDER BY source_timestamp DESC, msg_id DESC) AS INTEGER) AS rank,
       msg_id, source_timestamp, application_uri, display_name, value
FROM readings WHERE source_timestamp IS NOT NULL
ORDER BY source_timestamp DESC, msg_id DESC LIMIT 1000
"""

_KEYED = f"""
WITH {READINGS_CTE},
keyed AS (
    SELECT *, lower(rtrim(application_uri)) AS dk, lower(rtrim(node_id)) AS nk,
           lower(rtrim(display_name)) AS tk
    FROM readings
    WHERE application_uri IS NOT NULL AND source_timestamp IS NOT NULL
)
"""

SECOND_SPINE = f"""
{_KEYED}
SELECT min(application_uri) AS application_uri, min(node_id) AS node_id,
       date_trunc('second', source_timestamp) AS second, count(*) AS n_readings
FROM keyed WHERE nk IS NOT NULL GROUP BY dk, nk, date_trunc('second', source_timestamp)
"""


def _tag_in_second(tag: str) -> str:
    return f"""(
        SELECT k.value FROM keyed k
        WHERE k.dk = s.dk AND k.tk = '{tag.lower()}'
          AND k.source_timestamp >= s.second AND k.source_timestamp < s.second + INTERVAL 1 SECOND)"""


# Per-second pivot with scalar subqueries, which fail on two readings.
SECOND_PIVOT_BY_SUBQUERY = f"""
{_KEYED},
spine AS (
    SELECT dk, min(application_uri) AS application_uri, min(node_id) AS node_id,
           date_trunc('second', source_timestamp) AS second
    FROM keyed WHERE nk IS NOT NULL GROUP BY dk, nk, date_trunc('second', source_timestamp)
)
SELECT application_uri, node_id, second,
       {_tag_in_second('DipData')} AS DipData,
       {_tag_in_second('SpikeData')} AS SpikeData,
       {_tag_in_second('RandomSignedInt32')} AS RandomSignedInt32
FROM spine s
"""


def _newest_in_hour(tag: str) -> str:
    return f"""(
        SELECT k.value FROM keyed k
        WHERE k.dk = s.dk AND k.tk = '{tag.lower()}'
          AND k.source_timestamp >= s.hour AND k.source_timestamp < s.hour + INTERVAL 1 HOUR
        ORDER BY k.source_timestamp DESC, k.msg_id DESC LIMIT 1)"""


HOURLY_PIVOT_NEWEST = f"""
{_KEYED},
spine AS (
    SELECT dk, min(application_uri) AS application_uri, min(node_id) AS node_id,
           date_trunc('hour', source_timestamp) AS hour
    FROM keyed WHERE nk IS NOT NULL GROUP BY dk, nk, date_trunc('hour', source_timestamp)
)
SELECT application_uri, node_id, hour,
       {_newest_in_hour('DipData')} AS DipData,
       {_newest_in_hour('SpikeData')} AS SpikeData,
       {_newest_in_hour('RandomSignedInt32')} AS RandomSignedInt32
FROM spine s
"""

DIPDATA_WITHIN_999MS = f"""
{_KEYED},
spine AS (
    SELECT dk, min(application_uri) AS application_uri, min(node_id) AS node_id,
           date_trunc('second', source_timestamp) AS second
    FROM keyed WHERE nk IS NOT NULL GROUP BY dk, nk, date_trunc('second', source_timestamp)
)
SELECT application_uri, node_id, second,
    (SELECT k.value FROM keyed k
     WHERE k.dk = s.dk AND k.tk = 'dipdata'
       AND k.source_timestamp BETWEEN s.second AND s.second + INTERVAL 999 MILLISECOND) AS value
FROM spine s
"""

READING_ROW_NUMBERS = f"""
WITH {READINGS_CTE}
SELECT msg_id, row_number() OVER (ORDER BY source_timestamp ASC NULLS LAST, msg_id) AS row_id
FROM readings
"""

LATE_READINGS_ONE_MINUTE = f"""
WITH {READINGS_CTE},
seen AS (
    SELECT *, max(source_timestamp) OVER (ORDER BY enqueued_at, msg_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM readings
)
SELECT msg_id, application_uri, source_timestamp, enqueued_at,
       (epoch_us(m) - epoch_us(source_timestamp)) / 1e6 AS lateness_seconds
FROM seen
WHERE source_timestamp IS NOT NULL AND epoch_us(m) - epoch_us(source_timestamp) > 60000000
"""

SUBSCRIBED_PAIRS = """
WITH el AS (
    SELECT endpoint_url, use_security, unnest(opc_nodes) AS n FROM subscriptions
), pairs AS (
    SELECT endpoint_url, n.id AS node_id, max(n.display_name) AS display_name,
           max(n.publishing_interval) AS publishing_interval, count(*) AS n_listings
    FROM el WHERE n.id IS NOT NULL GROUP BY endpoint_url, n.id
), sec AS (
    SELECT endpoint_url, bool_or(use_security) AS use_security FROM subscriptions GROUP BY endpoint_url
)
SELECT p.endpoint_url, p.node_id, p.display_name, p.publishing_interval, s.use_security, p.n_listings
FROM pairs p LEFT JOIN sec s USING (endpoint_url)
"""

SUBSCRIBED_READINGS = f"""
WITH {READINGS_CTE},
el AS (SELECT endpoint_url, unnest(opc_nodes) AS n FROM subscriptions),
pairs AS (
    SELECT endpoint_url, n.id AS node_id, max(n.display_name) AS subscribed_name,
           max(n.publishing_interval) AS publishing_interval
    FROM el WHERE n.id IS NOT NULL GROUP BY endpoint_url, n.id
)
SELECT r.msg_id, r.endpoint_url, r.node_id, p.subscribed_name, p.publishing_interval, r.source_timestamp, r.value
FROM readings r JOIN pairs p ON r.endpoint_url = p.endpoint_url AND r.node_id = p.node_id
"""

UNSUBSCRIBED_PAIRS = f"""
WITH {READINGS_CTE},
el AS (SELECT endpoint_url, unnest(opc_nodes) AS n FROM subscriptions),
pairs AS (SELECT DISTINCT endpoint_url, n.id AS node_id FROM el WHERE n.id IS NOT NULL)
SELECT r.endpoint_url, r.node_id, count(*) AS n_readings,
       min(r.source_timestamp) AS first_seen, max(r.source_timestamp) AS last_seen
FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.endpoint_url = r.endpoint_url AND p.node_id = r.node_id)
GROUP BY r.endpoint_url, r.node_id
"""

BOTH_FEEDS = """
SELECT 'tag' AS feed, msg_id, enqueued_at, source, NULL::VARCHAR AS device, body FROM tag_messages
UNION ALL
SELECT 'sensor' AS feed, msg_id, enqueued_at, source, device, body FROM sensor_messages
"""

FLATTENED_SENSOR_ROWS = r"""
WITH objs AS (
    SELECT msg_id, enqueued_at, device, body FROM sensor_messages
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_at) = 1
)
SELECT msg_id, device,
    CASE WHEN json_type(body, '$.timeCreated') = 'VARCHAR' THEN
        try_cast(regexp_replace(json_extract_string(body, '$.timeCreated'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)
    END AS time_created,
    CASE WHEN json_type(body, '$.machine.temperature') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER')
         THEN CAST(json_extract(body, '$.machine.temperature') AS DOUBLE) END AS machine_temperature,
    CASE WHEN json_type(body, '$.machine.pressure') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER')
         THEN CAST(json_extract(body, '$.machine.pressure') AS DOUBLE) END AS machine_pressure,
    CASE WHEN json_type(body, '$.ambient.temperature') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER')
         THEN CAST(json_extract(body, '$.ambient.temperature') AS DOUBLE) END AS ambient_temperature,
    CASE WHEN json_type(body, '$.ambient.humidity') IN ('DOUBLE','BIGINT','UBIGINT','INTEGER')
         THEN CAST(json_extract(body, '$.ambient.humidity') AS DOUBLE) END AS ambient_humidity
FROM objs
"""

ROUTED_MESSAGES = f"""
WITH feeds AS ({BOTH_FEEDS}),
numbered AS (SELECT *, row_number() OVER () AS rid FROM feeds),
matched AS (
    SELECT DISTINCT n.rid, r.destination
    FROM numbered n JOIN routes r
      ON (r.source_pattern LIKE '%*' AND starts_with(n.source, left(r.source_pattern, length(r.source_pattern) - 1)))
      OR (r.source_pattern NOT LIKE '%*' AND n.source = r.source_pattern)
)
SELECT m.destination, n.feed, n.msg_id, n.enqueued_at, n.body
FROM matched m JOIN numbered n USING (rid)
"""

CURRENT_SCHEMA_VERSION = """
SELECT version, applied_on FROM schema_versions ORDER BY applied_on DESC, version DESC LIMIT 1
"""

HOUSING_PAIRS = """
SELECT f.id, f.crim, f.zn, f.indus, f.chas, f.nox, f.rm, f.age, f.dis, f.rad, f.tax, f.ptratio, f.b, f.lstat, t.medv
FROM housing_features f JOIN (SELECT DISTINCT id, medv FROM housing_targets) t USING (id)
"""

_HOUSING_FEATURES = ["crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio", "b", "lstat"]

HOUSING_QUARTILES = "WITH c AS (SELECT * FROM (" + HOUSING_PAIRS + ") WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in [*_HOUSING_FEATURES, "medv"]
) + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q3, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr,
       CASE WHEN quantile_cont({c}, 0.75) = quantile_cont({c}, 0.25) THEN 1.0
            ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS scale FROM c"""
    for c in _HOUSING_FEATURES
)

_MEASURES = ("machine_temperature", "machine_pressure", "ambient_temperature", "ambient_humidity")

# Minimum, mean and maximum of each measure per sensor and minute.
SENSOR_MINUTES = f"""
WITH flat AS (SELECT *, lower(rtrim(device)) AS k FROM ({FLATTENED_SENSOR_ROWS}) WHERE time_created IS NOT NULL),
names AS (SELECT k, min(device) AS device FROM flat GROUP BY k)
SELECT n.device, date_trunc('minute', f.time_created) AS minute, count(*) AS n_readings,
       {", ".join(f"min({m}) AS {m}_min, avg({m}) AS {m}_avg, max({m}) AS {m}_max" for m in _MEASURES)}
FROM flat f JOIN names n ON f.k IS NOT DISTINCT FROM n.k
GROUP BY ALL
"""

# Sessions reading by reading: a new one begins after more than three minutes of silence.
DEVICE_SESSIONS = f"""
WITH r AS (
    SELECT lower(rtrim(application_uri)) AS k, application_uri AS uri, source_timestamp AS t
    FROM ({PARSED_TAG_READINGS}) WHERE application_uri IS NOT NULL AND source_timestamp IS NOT NULL
),
steps AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY k ORDER BY t) <= INTERVAL 3 MINUTE THEN 0 ELSE 1 END AS opens FROM r
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY k ORDER BY t) AS s FROM steps),
sessions AS (SELECT k, s, min(t) AS a, max(t) AS b, count(*) AS n FROM numbered GROUP BY k, s)
SELECT (SELECT min(uri) FROM r WHERE r.k = x.k) AS application_uri, CAST(s AS BIGINT) AS session, a AS session_start,
       b AS session_end, n AS n_readings, s = max(s) OVER (PARTITION BY k) AS is_last,
       (epoch_us(coalesce(lead(a) OVER (PARTITION BY k ORDER BY s), (SELECT max(t) FROM r))) - epoch_us(b)) / 1e6 AS gap_seconds
FROM sessions x
"""

# Readings more than three interquartile ranges from the median of their series.
TAG_OUTLIERS = f"""
WITH r AS (
    SELECT *, lower(rtrim(application_uri)) AS k, lower(rtrim(display_name)) AS g FROM ({PARSED_TAG_READINGS})
    WHERE application_uri IS NOT NULL AND display_name IS NOT NULL AND value IS NOT NULL
),
q AS (SELECT k, g, quantile_cont(value, [0.25, 0.5, 0.75]) AS p FROM r GROUP BY k, g),
u AS (SELECT k, g, p[2] AS median, CASE WHEN p[3] = p[1] THEN 1 ELSE p[3] - p[1] END AS scale FROM q)
SELECT msg_id, application_uri, display_name, source_timestamp, value, median, scale, (value - median) / scale AS deviation
FROM r JOIN u USING (k, g) WHERE abs((value - median) / scale) > 3
"""

# Hourly means of each series; a value counts until the next reading, for three minutes at most.
HOURLY_MEANS = f"""
WITH r AS (
    SELECT *, lower(rtrim(application_uri)) AS k, lower(rtrim(display_name)) AS g FROM ({PARSED_TAG_READINGS})
    WHERE application_uri IS NOT NULL AND display_name IS NOT NULL AND source_timestamp IS NOT NULL
),
held AS (
    SELECT k, g, value, epoch_us(source_timestamp) AS a, least(epoch_us(source_timestamp) + 180000000, epoch_us(lead(source_timestamp)
        OVER (PARTITION BY k, g ORDER BY source_timestamp, msg_id))) AS b
    FROM r
),
parts AS (
    SELECT k, g, value, a // 3600000000 AS h, least(b, (a // 3600000000 + 1) * 3600000000) - a AS us FROM held
    UNION ALL
    SELECT k, g, value, b // 3600000000, b % 3600000000 FROM held WHERE b // 3600000000 > a // 3600000000
),
names AS (SELECT k, g, min(application_uri) AS application_uri, min(display_name) AS display_name FROM r GROUP BY k, g)
SELECT application_uri, display_name, make_timestamptz(h * 3600000000) AS hour, sum(us) / 1e6 AS covered_seconds,
       sum(value * us) / sum(us) AS mean_value
FROM parts JOIN names USING (k, g) WHERE value IS NOT NULL
GROUP BY application_uri, display_name, h HAVING sum(us) > 0
"""


def _drift(column: str) -> str:
    return f"SELECT k, '{column}' AS tag, count(*) AS n_rows, quantile_cont({column}, [0.25, 0.5, 0.75]) AS q FROM s GROUP BY k"


# Quartiles of the complete snapshot rows beside the centre and scale of each device's newest model.
MODEL_DRIFT = f"""
WITH s AS (SELECT *, lower(rtrim(application_uri)) AS k FROM ({COMPLETE_SNAPSHOT_ROWS_BY_SUBQUERY})),
stats AS ({" UNION ALL ".join(_drift(c) for c in ("DipData", "SpikeData", "RandomSignedInt32"))}),
newest AS (
    SELECT lower(rtrim(application_uri)) AS k, id, decode(data) AS j FROM model_registry WHERE application_uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY id DESC) = 1
),
inputs AS (
    SELECT k, id, i, json_extract_string(j, '$.inputs[' || i || '].name') AS feature,
        CAST(json_extract(j, '$.center[' || i || ']') AS DOUBLE) AS center, CAST(json_extract(j, '$.scale[' || i || ']') AS DOUBLE) AS scale
    FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.inputs') AS BIGINT))) AS i FROM newest WHERE json_valid(j))
)
SELECT k AS device_key, i + 1 AS position, id AS model_id, feature, d.n_rows, q[2] AS median, q[3] - q[1] AS iqr,
       (q[2] - center) / nullif(scale, 0) AS center_shift, (q[3] - q[1]) / nullif(scale, 0) AS spread_ratio
FROM inputs JOIN (SELECT k, max(n_rows) AS n_rows FROM stats GROUP BY k) d USING (k)
LEFT JOIN stats ON stats.k = inputs.k AND lower(tag) = lower(feature)
"""

ALL: dict[str, str] = {
    "hourly_tag_means": HOURLY_MEANS,
    "model_drift_report": MODEL_DRIFT,
    "sensor_minute_rollup": SENSOR_MINUTES,
    "device_session_gaps": DEVICE_SESSIONS,
    "tag_outlier_report": TAG_OUTLIERS,
    "parse_tag_messages": PARSED_TAG_READINGS,
    "tag_snapshot": TAG_SNAPSHOT_BY_SUBQUERY,
    "complete_snapshot_rows": COMPLETE_SNAPSHOT_ROWS_BY_SUBQUERY,
    "previous_tag_value": PREVIOUS_SPIKE_BY_SUBQUERY,
    "devices_with_data": DEVICE_READING_COUNTS,
    "device_readings": BUSIEST_DEVICE_READINGS,
    "newest_readings": NEWEST_THOUSAND_READINGS,
    "bucket_spine": SECOND_SPINE,
    "rows_to_columns": SECOND_PIVOT_BY_SUBQUERY,
    "rows_to_columns_hourly_last": HOURLY_PIVOT_NEWEST,
    "tag_value_in_second": DIPDATA_WITHIN_999MS,
    "number_readings": READING_ROW_NUMBERS,
    "late_reading_report": LATE_READINGS_ONE_MINUTE,
    "subscription_nodes": SUBSCRIBED_PAIRS,
    "subscription_filter": SUBSCRIBED_READINGS,
    "unsubscribed_readings": UNSUBSCRIBED_PAIRS,
    "current_schema_version": CURRENT_SCHEMA_VERSION,
    "housing_training_rows": HOUSING_PAIRS,
    "robust_stats": HOUSING_QUARTILES,
}
