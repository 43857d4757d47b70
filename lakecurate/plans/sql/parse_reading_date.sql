-- Per stored line, the day key and its parsed date.
SELECT feed_file, line_no, substring(reading_time, 1, 8) AS reading_date, CASE WHEN regexp_matches(substring(reading_time, 1, 8), '^[0-9]{8}$') THEN CAST(try_strptime(substring(reading_time, 1, 8), '%Y%m%d') AS DATE) END AS reading_datestamp FROM (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed)
