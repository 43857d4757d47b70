-- Five-minute windows whose mean free memory is below 15 or above 75.
WITH m AS (SELECT cluster_id, timezone('UTC', sampled_at) AS sampled_at, value FROM cluster_metrics WHERE metric_name = 'YARNMemoryAvailablePercentage'),
w AS (
    SELECT cluster_id, timezone('UTC', to_timestamp(floor(epoch(sampled_at) / 300) * 300)) AS window_start, avg(value) AS avg_value
    FROM m GROUP BY ALL
)
SELECT cluster_id, window_start, window_start + INTERVAL 300 SECOND AS window_end, avg_value,
       CASE WHEN avg_value < 15 THEN 'LOW' ELSE 'HIGH' END AS alert
FROM w WHERE avg_value < 15 OR avg_value > 75
