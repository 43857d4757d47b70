-- Per cluster and metric: first and last sample, distinct sample times and all-NULL times.
WITH t AS (
    SELECT cluster_id, metric_name, timezone('UTC', sampled_at) AS sampled_at, count(value) AS vals
    FROM cluster_metrics GROUP BY ALL
)
SELECT cluster_id, metric_name, min(sampled_at) AS first_sample, max(sampled_at) AS last_sample,
       count(*) AS samples, count(*) FILTER (WHERE vals = 0) AS null_values,
       epoch(max(sampled_at)) - epoch(min(sampled_at)) AS lifetime_seconds
FROM t GROUP BY ALL
