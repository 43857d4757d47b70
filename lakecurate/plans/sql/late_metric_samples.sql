-- Arrival delay of metric samples per cluster and metric.
SELECT cluster_id, metric_name, count(*) AS row_count,
       count(*) FILTER (WHERE epoch(received_at) - epoch(sampled_at) > 600) AS late_rows,
       max(epoch(received_at) - epoch(sampled_at)) AS max_delay
FROM cluster_metrics GROUP BY ALL
