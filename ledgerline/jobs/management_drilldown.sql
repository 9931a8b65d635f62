SELECT 'manager_branch' AS path, manager AS level1, NULL AS level2, true AS is_subtotal,
       sum(quantity * price)::DECIMAL(38, 4) AS revenue FROM sales GROUP BY manager
UNION ALL
SELECT 'manager_branch', manager, branch, false, sum(quantity * price)::DECIMAL(38, 4) FROM sales GROUP BY manager, branch
UNION ALL
SELECT 'city_product', city, NULL, true, sum(quantity * price)::DECIMAL(38, 4) FROM sales GROUP BY city
UNION ALL
SELECT 'city_product', city, product_name, false, sum(quantity * price)::DECIMAL(38, 4) FROM sales GROUP BY city, product_name
