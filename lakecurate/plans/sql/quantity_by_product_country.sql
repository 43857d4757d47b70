-- Total quantity and rows per product and normalized country.
SELECT product_id, upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country_key,
       sum(CASE WHEN regexp_matches(quantity, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR regexp_matches(quantity, '^\s*NaN\s*$') THEN TRY_CAST(quantity AS DOUBLE) END) AS total_quantity, count(*) AS row_count
FROM purchases GROUP BY ALL
