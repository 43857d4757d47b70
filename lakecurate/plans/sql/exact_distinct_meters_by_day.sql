-- Exact distinct meters per reading day of the curated energy readings; estimates must land within 10%.
SELECT substring(f.reading_time, 1, 8) AS reading_date, count(DISTINCT f.meter_id) AS meters
FROM meter_feed f LEFT JOIN channel_codes cc ON cc.code = f.reading_type
WHERE f.record_type = 'D' AND COALESCE(cc.label, f.reading_type) IN ('KWH_REC', 'KWH_DEL')
GROUP BY 1
