SELECT product_name, CASE WHEN price > 1000 THEN 'Premium' WHEN price > 500 THEN 'High' ELSE 'Standard' END AS band,
       count(*) AS lines, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM clean GROUP BY ALL
