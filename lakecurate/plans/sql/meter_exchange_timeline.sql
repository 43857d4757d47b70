-- The meters of each service point in order, and how long they ran side by side.
WITH times AS (
    SELECT service_point_id, meter_id, CASE WHEN length(regexp_extract(reading_time, '^[0-9]+')) = 14
                THEN try_strptime(regexp_extract(reading_time, '^[0-9]+'), '%Y%m%d%H%M%S') END AS t
    FROM meter_feed WHERE record_type = 'D' AND meter_id IS NOT NULL AND service_point_id IS NOT NULL
), spans AS (
    SELECT service_point_id, meter_id, min(t) AS first_reading, max(t) AS last_reading
    FROM times WHERE t IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY service_point_id ORDER BY first_reading, last_reading, meter_id) AS place
    FROM spans
)
SELECT a.service_point_id, a.meter_id, CAST(a.place AS INTEGER) AS position, a.first_reading, a.last_reading,
       max(b.meter_id) FILTER (WHERE b.place = a.place - 1) AS previous_meter_id,
       CAST(CASE WHEN a.place > 1 THEN greatest(0, epoch(least(a.last_reading, max(b.last_reading)))
                                                   - epoch(a.first_reading)) END AS BIGINT) AS overlap_seconds,
       (SELECT count(*) FROM spans s WHERE s.service_point_id = a.service_point_id) AS meters
FROM placed a LEFT JOIN placed b ON b.service_point_id = a.service_point_id AND b.place < a.place
GROUP BY a.service_point_id, a.meter_id, a.place, a.first_reading, a.last_reading
