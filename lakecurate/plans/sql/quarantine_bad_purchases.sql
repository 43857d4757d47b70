-- Distinct transaction rows that fail a check, with the first reason.
WITH d AS (SELECT DISTINCT id, customer_id, product_id, quantity, paid_at, country FROM purchases),
checked AS (
    SELECT *, CASE WHEN product_id IS NULL THEN 'no_product'
                   WHEN (CASE WHEN regexp_matches(quantity, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR regexp_matches(quantity, '^\s*NaN\s*$') THEN TRY_CAST(quantity AS DOUBLE) END) IS NULL THEN 'bad_quantity'
                   WHEN (CASE WHEN regexp_matches(paid_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(paid_at, '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'bad_time' END AS reason
    FROM d
)
SELECT * FROM checked WHERE reason IS NOT NULL
