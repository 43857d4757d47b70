-- Activity times after which a cluster stayed idle for 30 minutes, known 10 minutes later.
WITH active AS (
    SELECT DISTINCT cluster_id, sampled_at FROM cluster_metrics
    WHERE metric_name = 'AppsRunning' AND value > 0 AND received_at <= sampled_at + INTERVAL 600 SECONDS
), followed AS (
    SELECT *, lead(sampled_at) OVER (PARTITION BY cluster_id ORDER BY sampled_at) AS next_at FROM active
)
SELECT cluster_id, timezone('UTC', sampled_at) AS idle_since,
       timezone('UTC', sampled_at + INTERVAL 1800 SECONDS) AS alarm_at
FROM followed
WHERE (next_at IS NULL OR next_at > sampled_at + INTERVAL 1800 SECONDS)
  AND sampled_at + INTERVAL 2400 SECONDS < (SELECT max(received_at) FROM cluster_metrics)
