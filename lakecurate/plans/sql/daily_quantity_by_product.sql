-- Quantity and distinct transactions per product and payment day.
SELECT product_id, CAST(CASE WHEN regexp_matches(paid_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(paid_at, '%Y-%m-%d %H:%M:%S') END AS DATE) AS paid_day, sum(CASE WHEN regexp_matches(quantity, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR regexp_matches(quantity, '^\s*NaN\s*$') THEN TRY_CAST(quantity AS DOUBLE) END) AS total_quantity, count(DISTINCT id) AS transactions
FROM purchases WHERE (CASE WHEN regexp_matches(paid_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(paid_at, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL GROUP BY ALL
