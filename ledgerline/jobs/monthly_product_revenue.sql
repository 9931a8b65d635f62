, per AS (
    SELECT product_name, strftime(transaction_date, '%Y-%m') AS month,
           year(transaction_date) * 12 + month(transaction_date) AS m,
           sum(quantity * price)::DECIMAL(38, 4) AS revenue, count(DISTINCT transaction_id) AS orders
    FROM sales GROUP BY ALL
)
SELECT a.product_name, a.month, a.revenue, a.orders, b.revenue AS previous_revenue,
       100 * (a.revenue::DOUBLE / nullif(b.revenue, 0)::DOUBLE - 1) AS change_pct
FROM per a LEFT JOIN per b ON a.product_name = b.product_name AND b.m = a.m - 1
