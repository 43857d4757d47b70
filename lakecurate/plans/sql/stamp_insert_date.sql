-- Per stored line, the load date of the run.
SELECT feed_file, line_no, current_date AS insert_date FROM (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed)
