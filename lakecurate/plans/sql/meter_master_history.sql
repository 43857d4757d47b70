-- Service point, account and multiplier of every meter over time.
WITH lines AS (
    SELECT meter_id, CASE WHEN length(regexp_extract(reading_time, '^[0-9]+')) = 14
                THEN try_strptime(regexp_extract(reading_time, '^[0-9]+'), '%Y%m%d%H%M%S') END AS t, service_point_id, service_multiplier,
           regexp_replace(account_number, '^\s+|\s+$', '', 'g') AS stripped, landed_at, feed_file, line_no
    FROM meter_feed WHERE record_type = 'D'
), kept AS (
    SELECT *, CASE WHEN regexp_matches(stripped, '^0+$') THEN '0' ELSE regexp_replace(stripped, '^0+', '') END AS account_key FROM lines
    WHERE meter_id IS NOT NULL AND t IS NOT NULL AND service_point_id IS NOT NULL
      AND service_multiplier IS NOT NULL AND stripped IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, t ORDER BY landed_at DESC, feed_file DESC, line_no DESC) = 1
), compared AS (
    SELECT *, lag((service_point_id, account_key, service_multiplier)) OVER (PARTITION BY meter_id ORDER BY t) AS before
    FROM kept
)
SELECT meter_id, t AS valid_from, lead(t) OVER (PARTITION BY meter_id ORDER BY t) AS valid_to, service_point_id,
       account_key, service_multiplier
FROM compared WHERE before IS NULL OR before <> (service_point_id, account_key, service_multiplier)
