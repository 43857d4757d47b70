-- Raw channel codes on distinct detail lines, their label and whether curation keeps them.
WITH lines AS (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed WHERE record_type = 'D'),
per_code AS (
    SELECT reading_type, count(*) AS lines, count(DISTINCT meter_id) AS meters FROM lines GROUP BY reading_type
)
SELECT p.reading_type, COALESCE(cc.label, p.reading_type) AS reading_type_desc, p.lines,
       COALESCE(COALESCE(cc.label, p.reading_type) IN ('KWH_REC', 'KWH_DEL'), false) AS kept, p.meters
FROM per_code p LEFT JOIN channel_codes cc ON cc.code = p.reading_type
