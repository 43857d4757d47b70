-- Monthly energy, peak and estimated share per account, with short gaps filled.
WITH lines AS (
    SELECT f.record_type, f.meter_id, f.service_point_id, f.reading_type, f.reading_quality, f.reading_time,
           CASE WHEN regexp_matches(f.reading_value, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                  OR regexp_matches(f.reading_value, '^\s*NaN\s*$')
                THEN TRY_CAST(f.reading_value AS DOUBLE) END AS reading_value,
           f.obis_code, f.ansi_code, f.service_multiplier, f.dst_flag, f.account_number, f.source_quality_code,
           substring(f.reading_time, 1, 8) AS reading_date,
           current_date AS insert_date,
           CASE WHEN length(regexp_extract(f.reading_time, '^[0-9]+')) = 14
                THEN try_strptime(regexp_extract(f.reading_time, '^[0-9]+'), '%Y%m%d%H%M%S') END AS reading_timestamp,
           CASE WHEN regexp_matches(substring(f.reading_time, 1, 8), '^[0-9]{8}$')
                THEN CAST(try_strptime(substring(f.reading_time, 1, 8), '%Y%m%d') AS DATE) END AS reading_datestamp,
           COALESCE(cc.label, f.reading_type) AS reading_type_desc,
           COALESCE(qc.label, 'Unknown') AS reading_quality_desc,
           f.feed_file, f.line_no, timezone('UTC', f.landed_at) AS landed_at, f.reading_value AS reading_value_text
    FROM meter_feed f
    LEFT JOIN channel_codes cc ON cc.code = f.reading_type
    LEFT JOIN quality_codes qc ON qc.code = f.reading_quality
    WHERE f.record_type = 'D'
      AND COALESCE(cc.label, f.reading_type) IN ('KWH_REC', 'KWH_DEL')
), latest AS (
    SELECT meter_id, reading_type_desc, reading_timestamp, service_point_id, account_number, service_multiplier,
           reading_value,
           reading_quality_desc, feed_file, line_no, landed_at
    FROM lines
    WHERE meter_id IS NOT NULL AND reading_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_type_desc, reading_timestamp
                               ORDER BY landed_at DESC, feed_file DESC, line_no DESC) = 1
),
usable AS (
    SELECT * FROM latest WHERE reading_value IS NOT NULL AND NOT isnan(reading_value)
), paired AS (
    SELECT *, lag(reading_timestamp) OVER w AS t1, lag(reading_value) OVER w AS v1,
           lag(account_number) OVER w AS account1, lag(service_multiplier) OVER w AS multiplier1
    FROM usable WINDOW w AS (PARTITION BY meter_id, reading_type_desc ORDER BY reading_timestamp)
), gaps AS (
    SELECT *, epoch(reading_timestamp) - epoch(t1) AS d FROM paired WHERE t1 IS NOT NULL
), fillable AS (
    SELECT *, CAST(d / 900 AS INTEGER) AS n FROM gaps WHERE d > 900 AND d <= 14400 AND d % 900 = 0
), every AS (
    SELECT reading_type_desc, reading_timestamp, reading_value, reading_quality_desc, account_number,
           service_multiplier FROM usable
    UNION ALL
    SELECT reading_type_desc, t1 + to_seconds(900 * k), v1 + (reading_value - v1) * k / n, 'Estimate',
           account1, multiplier1
    FROM fillable, range(1, n) AS r(k)
), numbered AS (
    SELECT *, regexp_replace(account_number, '^\s+|\s+$', '', 'g') AS stripped,
           CASE WHEN regexp_matches(service_multiplier, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(service_multiplier AS DOUBLE) END AS multiplier
    FROM every
), energies AS (
    SELECT *, reading_value * COALESCE(multiplier, 1) AS energy, CASE WHEN regexp_matches(stripped, '^0+$') THEN '0' ELSE regexp_replace(stripped, '^0+', '') END AS account_key
    FROM numbered WHERE stripped IS NOT NULL
), moments AS (
    SELECT account_key, reading_timestamp, sum(energy) FILTER (WHERE reading_type_desc = 'KWH_DEL') AS delivered,
           sum(energy) FILTER (WHERE reading_type_desc = 'KWH_REC') AS received, count(*) AS intervals,
           count(*) FILTER (WHERE reading_quality_desc = 'Estimate') AS estimated
    FROM energies GROUP BY ALL
), peaks AS (
    SELECT account_key, date_trunc('month', reading_timestamp) AS month, delivered, reading_timestamp
    FROM moments WHERE delivered IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_key, month ORDER BY delivered DESC, reading_timestamp) = 1
), months AS (
    SELECT account_key, date_trunc('month', reading_timestamp) AS month, COALESCE(sum(delivered), 0) AS delivered,
           COALESCE(sum(received), 0) AS received, CAST(sum(intervals) AS BIGINT) AS intervals,
           CAST(sum(estimated) AS BIGINT) AS estimated
    FROM moments GROUP BY ALL
)
SELECT m.account_key, CAST(m.month AS DATE) AS month, m.delivered, m.received, p.delivered AS peak_energy,
       p.reading_timestamp AS peak_at, m.intervals, m.estimated
FROM months m LEFT JOIN peaks p ON p.account_key = m.account_key AND p.month = m.month
