-- Per active cluster, the share of its active span spent idle beyond 1800 s.
WITH a AS (SELECT DISTINCT cluster_id, timezone('UTC', sampled_at) AS t FROM cluster_metrics WHERE metric_name = 'AppsRunning' AND value > 0),
p AS (SELECT cluster_id, lag(t) OVER (PARTITION BY cluster_id ORDER BY t) AS s, t AS e FROM a),
g AS (
    SELECT cluster_id, sum(epoch(e) - epoch(s)) AS idle_seconds, count(*) AS gaps FROM p
    WHERE s IS NOT NULL AND epoch(e) - epoch(s) > 1800 GROUP BY cluster_id
), l AS (SELECT cluster_id, min(t) AS first_active, max(t) AS last_active FROM a GROUP BY cluster_id)
SELECT l.cluster_id, first_active, last_active, epoch(last_active) - epoch(first_active) AS span_seconds,
       COALESCE(idle_seconds, 0) AS idle_seconds, COALESCE(gaps, 0) AS gaps,
       CASE WHEN epoch(last_active) - epoch(first_active) <> 0
            THEN COALESCE(idle_seconds, 0) / (epoch(last_active) - epoch(first_active)) END AS idle_share
FROM l LEFT JOIN g USING (cluster_id)
