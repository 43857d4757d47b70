-- Runs of back-to-back alert windows of one kind per cluster.
WITH m AS (SELECT cluster_id, timezone('UTC', sampled_at) AS sampled_at, value FROM cluster_metrics WHERE metric_name = 'YARNMemoryAvailablePercentage'),
w AS (
    SELECT cluster_id, timezone('UTC', to_timestamp(floor(epoch(sampled_at) / 300) * 300)) AS window_start, avg(value) AS avg_value
    FROM m GROUP BY ALL
), a AS (
    SELECT cluster_id, window_start, window_start + INTERVAL 300 SECOND AS window_end, avg_value,
           CASE WHEN avg_value < 15 THEN 'LOW' ELSE 'HIGH' END AS alert
    FROM w WHERE avg_value < 15 OR avg_value > 75
), s AS (
    SELECT *, CASE WHEN lag(window_start) OVER (PARTITION BY cluster_id, alert ORDER BY window_start)
                        = window_start - INTERVAL 300 SECOND THEN 0 ELSE 1 END AS is_start
    FROM a
), e AS (
    SELECT *, sum(is_start) OVER (PARTITION BY cluster_id, alert ORDER BY window_start) AS episode FROM s
)
SELECT cluster_id, alert, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       CASE WHEN alert = 'LOW' THEN min(avg_value) ELSE max(avg_value) END AS worst_value
FROM e GROUP BY cluster_id, alert, episode
