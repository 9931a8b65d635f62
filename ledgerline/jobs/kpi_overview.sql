SELECT coalesce(sum(quantity * price), 0)::DECIMAL(38, 4) AS total_revenue,
       count(DISTINCT transaction_id) AS total_orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(quantity * price)::DOUBLE / nullif(count(DISTINCT transaction_id), 0), 0) AS average_order_value,
       coalesce(sum(quantity * price)::DOUBLE / nullif(count(DISTINCT customer_id), 0), 0) AS arpu
FROM sales
