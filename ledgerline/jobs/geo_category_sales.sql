SELECT country, city, product_name, sum(quantity * price)::DECIMAL(38, 4) AS revenue,
       count(DISTINCT transaction_id) AS orders
FROM sales GROUP BY ALL
