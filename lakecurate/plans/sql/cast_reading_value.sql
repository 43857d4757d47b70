-- Per stored line, the reading value read as a double.
SELECT feed_file, line_no, reading_value, CASE WHEN regexp_matches(reading_value, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR regexp_matches(reading_value, '^\s*NaN\s*$') THEN TRY_CAST(reading_value AS DOUBLE) END AS value FROM (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed)
