-- Each account's energy in the five hours of highest system load (at most one hour per day).
WITH lines AS (
    SELECT f.record_type, f.meter_id, f.service_point_id, f.reading_type, f.reading_quality, f.reading_time,
           CASE WHEN regexp_matches(f.reading_value, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                  OR regexp_matches(f.reading_value, '^\s*NaN\s*$')
                THEN TRY_CAST(f.reading_value AS DOUBLE) END AS reading_value,
           f.obis_code, f.ansi_code, f.service_multiplier, f.dst_flag, f.account_number, f.source_quality_code,
           substring(f.reading_time, 1, 8) AS reading_date,
           current_date AS insert_date,
           CASE WHEN length(regexp_extract(f.reading_time, '^[0-9]+')) = 14
                THEN try_strptime(regexp_extract(f.reading_time, '^[0-9]+'), '%Y%m%d%H%M%S') END AS reading_timestamp,
           CASE WHEN regexp_matches(substring(f.reading_time, 1, 8), '^[0-9]{8}$')
                THEN CAST(try_strptime(substring(f.reading_time, 1, 8), '%Y%m%d') AS DATE) END AS reading_datestamp,
           COALESCE(cc.label, f.reading_type) AS reading_type_desc,
           COALESCE(qc.label, 'Unknown') AS reading_quality_desc,
           f.feed_file, f.line_no, timezone('UTC', f.landed_at) AS landed_at, f.reading_value AS reading_value_text
    FROM meter_feed f
    LEFT JOIN channel_codes cc ON cc.code = f.reading_type
    LEFT JOIN quality_codes qc ON qc.code = f.reading_quality
    WHERE f.record_type = 'D'
      AND COALESCE(cc.label, f.reading_type) IN ('KWH_REC', 'KWH_DEL')
), latest AS (
    SELECT meter_id, reading_type_desc, reading_timestamp, service_point_id, account_number, reading_value,
           reading_quality_desc, feed_file, line_no, landed_at
    FROM lines
    WHERE meter_id IS NOT NULL AND reading_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_type_desc, reading_timestamp
                               ORDER BY landed_at DESC, feed_file DESC, line_no DESC) = 1
),
usable AS (
    SELECT *, avg(reading_value) OVER meter AS mean_value, stddev_pop(reading_value) OVER meter AS stddev_value,
           regexp_replace(account_number, '^\s+|\s+$', '', 'g') AS stripped
    FROM latest
    WHERE reading_type_desc = 'KWH_DEL' AND reading_value IS NOT NULL AND NOT isnan(reading_value)
    WINDOW meter AS (PARTITION BY meter_id)
), hourly AS (
    SELECT CASE WHEN regexp_matches(stripped, '^0+$') THEN '0' ELSE regexp_replace(stripped, '^0+', '') END AS account_key,
           date_trunc('hour', reading_timestamp) AS hour_start, sum(reading_value) AS energy
    FROM usable
    WHERE stripped IS NOT NULL
      AND NOT (stddev_value > 0 AND abs(reading_value - mean_value) / stddev_value > 4)
    GROUP BY ALL
), top AS (
    SELECT hour_start, sum(energy) AS load FROM hourly GROUP BY hour_start
    QUALIFY row_number() OVER (PARTITION BY CAST(hour_start AS DATE) ORDER BY sum(energy) DESC, hour_start) = 1
    ORDER BY load DESC, hour_start LIMIT 5
)
SELECT account_key, COALESCE(sum(energy) FILTER (t.hour_start IS NOT NULL), 0) AS peak_energy,
       COALESCE(sum(energy) FILTER (t.hour_start IS NOT NULL), 0) / NULLIF((SELECT sum(load) FROM top), 0) AS peak_share
FROM hourly h LEFT JOIN top t USING (hour_start) GROUP BY account_key
