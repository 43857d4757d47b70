-- Past days whose energy a run on 1 April 2025 saw differently.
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
earlier AS (
    SELECT meter_id, reading_type_desc, reading_timestamp, service_point_id, account_number, reading_value,
           reading_quality_desc, feed_file, line_no, landed_at
    FROM lines
    WHERE landed_at < TIMESTAMP '2025-04-01' AND meter_id IS NOT NULL AND reading_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_type_desc, reading_timestamp
                               ORDER BY landed_at DESC, feed_file DESC, line_no DESC) = 1
),
old AS (
    SELECT * FROM earlier WHERE reading_value IS NOT NULL AND NOT isnan(reading_value)
       AND reading_timestamp < TIMESTAMP '2025-04-01'
), new AS (
    SELECT * FROM latest WHERE reading_value IS NOT NULL AND NOT isnan(reading_value)
       AND reading_timestamp < TIMESTAMP '2025-04-01'
), matched AS (
    SELECT COALESCE(o.meter_id, n.meter_id) AS meter_id,
           CAST(COALESCE(o.reading_timestamp, n.reading_timestamp) AS DATE) AS reading_day,
           COALESCE(o.reading_type_desc, n.reading_type_desc) AS reading_type_desc,
           o.reading_value AS v0, n.reading_value AS v1
    FROM old o FULL JOIN new n ON o.meter_id = n.meter_id AND o.reading_type_desc = n.reading_type_desc
                              AND o.reading_timestamp = n.reading_timestamp
)
SELECT meter_id, reading_day, reading_type_desc, count(*) FILTER (WHERE v0 IS NULL) AS added,
       count(*) FILTER (WHERE v1 IS NULL) AS removed, count(*) FILTER (WHERE v0 <> v1) AS changed,
       sum(v0) AS energy_before, sum(v1) AS energy_after
FROM matched GROUP BY ALL HAVING added + removed + changed > 0
