-- Stored lines whose decoded channel is delivered or received energy.
SELECT f.record_type, f.meter_id, f.service_point_id, f.reading_type, f.reading_quality, f.reading_time, f.reading_value, f.obis_code, f.ansi_code, f.service_multiplier, f.dst_flag, f.account_number, f.source_quality_code, f.feed_file, f.line_no, timezone('UTC', f.landed_at) AS landed_at, COALESCE(cc.label, f.reading_type) AS reading_type_desc
FROM meter_feed f LEFT JOIN channel_codes cc ON cc.code = f.reading_type
WHERE COALESCE(cc.label, f.reading_type) IN ('KWH_REC', 'KWH_DEL')
