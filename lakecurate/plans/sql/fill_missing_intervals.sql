-- Straight-line estimates for short runs of missing quarter-hour energy intervals.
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
    SELECT meter_id, reading_type_desc, reading_timestamp, service_point_id, account_number, reading_value,
           reading_quality_desc, feed_file, line_no, landed_at
    FROM lines
    WHERE meter_id IS NOT NULL AND reading_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_type_desc, reading_timestamp
                               ORDER BY landed_at DESC, feed_file DESC, line_no DESC) = 1
),
usable AS (
    SELECT meter_id, reading_type_desc, reading_timestamp, reading_value FROM latest
    WHERE reading_value IS NOT NULL AND NOT isnan(reading_value)
), paired AS (
    SELECT *, lag(reading_timestamp) OVER w AS t1, lag(reading_value) OVER w AS v1
    FROM usable WINDOW w AS (PARTITION BY meter_id, reading_type_desc ORDER BY reading_timestamp)
), gaps AS (
    SELECT *, epoch(reading_timestamp) - epoch(t1) AS d FROM paired WHERE t1 IS NOT NULL
), fillable AS (
    SELECT *, CAST(d / 900 AS INTEGER) AS n FROM gaps WHERE d > 900 AND d <= 14400 AND d % 900 = 0
)
SELECT meter_id, reading_type_desc, t1 + to_seconds(900 * k) AS reading_timestamp,
       v1 + (reading_value - v1) * k / n AS reading_value, 'Estimate' AS reading_quality_desc
FROM fillable, range(1, n) AS r(k)
