SELECT strftime(transaction_date, '%Y-%m') AS month, branch, sum(quantity * price)::DECIMAL(38, 4) AS revenue,
       count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS customers
FROM sales GROUP BY ALL
