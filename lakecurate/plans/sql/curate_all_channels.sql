-- Curated readings of every labelled channel.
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
      AND COALESCE(cc.label, f.reading_type) IN (SELECT label FROM channel_codes)
)
SELECT record_type, meter_id, service_point_id, reading_type, reading_quality, reading_time, reading_value, obis_code, ansi_code, service_multiplier, dst_flag, account_number, source_quality_code, reading_date, insert_date, reading_timestamp, reading_datestamp, reading_type_desc, reading_quality_desc FROM lines
