-- Per customer: transactions, total quantity, first and last payment.
SELECT customer_id, count(DISTINCT id) AS transactions, sum(CASE WHEN regexp_matches(quantity, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR regexp_matches(quantity, '^\s*NaN\s*$') THEN TRY_CAST(quantity AS DOUBLE) END) AS total_quantity,
       min(CASE WHEN regexp_matches(paid_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(paid_at, '%Y-%m-%d %H:%M:%S') END) AS first_paid, max(CASE WHEN regexp_matches(paid_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(paid_at, '%Y-%m-%d %H:%M:%S') END) AS last_paid
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
