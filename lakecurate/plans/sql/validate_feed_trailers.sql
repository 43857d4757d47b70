-- Per landed file, counted detail lines against the trailer's declared count.
WITH lines AS (SELECT DISTINCT ON (feed_file, line_no) * FROM meter_feed),
per_file AS (
    SELECT feed_file, max(timezone('UTC', landed_at)) AS landed_at,
           count(*) FILTER (WHERE record_type IS NULL OR record_type NOT IN ('H', 'T')) AS detail_lines,
           max(CASE WHEN record_type = 'T' AND regexp_matches(meter_id, '^\s*[+-]?[0-9]+\s*$')
                    THEN TRY_CAST(trim(meter_id) AS BIGINT) END) AS declared_count,
           bool_or(record_type = 'T') AS has_trailer
    FROM lines GROUP BY feed_file
)
SELECT feed_file, landed_at, detail_lines, declared_count,
       CASE WHEN NOT COALESCE(has_trailer, false) THEN 'missing_trailer'
            WHEN declared_count = detail_lines THEN 'ok' ELSE 'count_mismatch' END AS status
FROM per_file
