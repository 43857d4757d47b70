-- The ten products with the largest total quantity.
WITH totals AS (SELECT product_id, sum(CASE WHEN regexp_matches(quantity, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR regexp_matches(quantity, '^\s*NaN\s*$') THEN TRY_CAST(quantity AS DOUBLE) END) AS total_quantity FROM purchases GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_id) AS INTEGER) AS rank, product_id, total_quantity
FROM totals WHERE product_id IS NOT NULL AND total_quantity IS NOT NULL
ORDER BY total_quantity DESC, product_id LIMIT 10
