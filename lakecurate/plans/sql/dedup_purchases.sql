-- Distinct transaction rows with the number of distinct rows sharing each id.
WITH d AS (SELECT DISTINCT id, customer_id, product_id, quantity, paid_at, country FROM purchases)
SELECT *, count(*) OVER (PARTITION BY id) AS id_versions FROM d
