-- Per stored line, the channel label (unknown codes pass through).
SELECT l.feed_file, l.line_no, l.reading_type, COALESCE(cc.label, l.reading_type) AS reading_type_desc
FROM (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed) l LEFT JOIN channel_codes cc ON cc.code = l.reading_type
