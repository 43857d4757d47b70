-- Every stored line with the value typed and the six curated columns.
SELECT l.feed_file, l.line_no, l.record_type, l.meter_id, l.service_point_id, l.reading_type, l.reading_quality,
       l.reading_time, CASE WHEN regexp_matches(reading_value, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR regexp_matches(reading_value, '^\s*NaN\s*$') THEN TRY_CAST(reading_value AS DOUBLE) END AS reading_value, l.obis_code, l.ansi_code, l.service_multiplier, l.dst_flag,
       l.account_number, l.source_quality_code, substring(reading_time, 1, 8) AS reading_date,
       current_date AS insert_date, CASE WHEN length(regexp_extract(reading_time, '^[0-9]+')) = 14 THEN try_strptime(regexp_extract(reading_time, '^[0-9]+'), '%Y%m%d%H%M%S') END AS reading_timestamp, CASE WHEN regexp_matches(substring(reading_time, 1, 8), '^[0-9]{8}$') THEN CAST(try_strptime(substring(reading_time, 1, 8), '%Y%m%d') AS DATE) END AS reading_datestamp,
       COALESCE(cc.label, l.reading_type) AS reading_type_desc, COALESCE(qc.label, 'Unknown') AS reading_quality_desc
FROM (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed) l
LEFT JOIN channel_codes cc ON cc.code = l.reading_type
LEFT JOIN quality_codes qc ON qc.code = l.reading_quality
