-- Spans longer than 1800 s between consecutive activity samples of a cluster.
WITH a AS (SELECT DISTINCT cluster_id, timezone('UTC', sampled_at) AS t FROM cluster_metrics WHERE metric_name = 'AppsRunning' AND value > 0),
p AS (SELECT cluster_id, lag(t) OVER (PARTITION BY cluster_id ORDER BY t) AS idle_start, t AS idle_end FROM a)
SELECT cluster_id, idle_start, idle_end, epoch(idle_end) - epoch(idle_start) AS idle_seconds
FROM p WHERE idle_start IS NOT NULL AND epoch(idle_end) - epoch(idle_start) > 1800
