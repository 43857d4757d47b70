-- Exact distinct customers per product; the estimates must land within 10% of these.
SELECT product_id, count(DISTINCT customer_id) AS customers FROM purchases GROUP BY product_id
