-- Per stored line, the reading time parsed as a UTC timestamp.
SELECT feed_file, line_no, reading_time, CASE WHEN length(regexp_extract(reading_time, '^[0-9]+')) = 14 THEN try_strptime(regexp_extract(reading_time, '^[0-9]+'), '%Y%m%d%H%M%S') END AS reading_timestamp FROM (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed)
