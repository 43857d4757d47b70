-- Customers shared by every two products, and how much more often than by chance.
WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM purchases
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (
    SELECT product_id, count(*) AS customers FROM bought GROUP BY product_id
), together AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT t.product_a, t.product_b, t.customers, a.customers AS customers_a, b.customers AS customers_b,
       CAST(t.customers AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM bought)
           / (CAST(a.customers AS DOUBLE) * b.customers) AS lift
FROM together t JOIN buyers a ON a.product_id = t.product_a JOIN buyers b ON b.product_id = t.product_b
