-- Five-minute free-memory statistics per cluster window.
WITH m AS (SELECT cluster_id, timezone('UTC', sampled_at) AS sampled_at, value FROM cluster_metrics WHERE metric_name = 'YARNMemoryAvailablePercentage')
SELECT cluster_id, timezone('UTC', to_timestamp(floor(epoch(sampled_at) / 300) * 300)) AS window_start,
       count(*) AS samples, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM m GROUP BY ALL
