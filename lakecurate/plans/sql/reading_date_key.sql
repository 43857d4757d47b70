-- Per stored line, the first eight characters of the reading time.
SELECT feed_file, line_no, reading_time, substring(reading_time, 1, 8) AS reading_date FROM (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed)
