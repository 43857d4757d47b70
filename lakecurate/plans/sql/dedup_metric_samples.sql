-- One sample per cluster, metric and time: earliest received, then smallest value, then unit.
SELECT cluster_id, metric_name, timezone('UTC', sampled_at) AS sampled_at, value, unit,
       timezone('UTC', received_at) AS received_at
FROM cluster_metrics
QUALIFY row_number() OVER (PARTITION BY cluster_id, metric_name, sampled_at
                           ORDER BY received_at, value ASC NULLS LAST, unit ASC NULLS LAST) = 1
