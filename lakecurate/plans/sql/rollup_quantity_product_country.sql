-- Quantity totals per product and country, per product, and overall.
SELECT CAST(CASE grouping(product_id, country) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       product_id, country, sum(CASE WHEN regexp_matches(quantity, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR regexp_matches(quantity, '^\s*NaN\s*$') THEN TRY_CAST(quantity AS DOUBLE) END) AS total_quantity
FROM purchases GROUP BY ROLLUP (product_id, country)
