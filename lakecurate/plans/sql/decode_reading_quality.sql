-- Per stored line, the quality label (Unknown when unlisted or NULL).
SELECT l.feed_file, l.line_no, l.reading_quality, COALESCE(qc.label, 'Unknown') AS reading_quality_desc
FROM (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed) l LEFT JOIN quality_codes qc ON qc.code = l.reading_quality
