-- Exact median and 95th percentile of free memory per cluster; the estimates must land near these.
SELECT cluster_id, quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.95) AS p95
FROM cluster_metrics WHERE metric_name = 'YARNMemoryAvailablePercentage' AND value IS NOT NULL
GROUP BY cluster_id
