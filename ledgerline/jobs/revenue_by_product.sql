, per AS (
    SELECT product_name, sum(quantity * price)::DECIMAL(38, 4) AS revenue, count(DISTINCT transaction_id) AS orders
    FROM sales GROUP BY product_name
)
SELECT product_name, revenue, orders, revenue::DOUBLE / orders AS average_order_value,
       revenue::DOUBLE / sum(revenue) OVER () AS revenue_share
FROM per
