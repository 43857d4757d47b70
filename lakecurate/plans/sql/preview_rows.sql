-- The first ten stored lines in file and line order.
SELECT record_type, meter_id, service_point_id, reading_type, reading_quality, reading_time, reading_value, obis_code, ansi_code, service_multiplier, dst_flag, account_number, source_quality_code, feed_file, line_no, timezone('UTC', landed_at) AS landed_at FROM meter_feed ORDER BY feed_file, line_no LIMIT 10
