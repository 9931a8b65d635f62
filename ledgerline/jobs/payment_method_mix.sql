, per AS (
    SELECT payment_method, sum(quantity * price)::DECIMAL(38, 4) AS revenue, count(DISTINCT transaction_id) AS orders
    FROM sales GROUP BY payment_method
)
SELECT payment_method, revenue, orders, revenue::DOUBLE / sum(revenue) OVER () AS revenue_share FROM per
