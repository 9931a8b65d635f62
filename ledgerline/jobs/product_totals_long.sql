SELECT product_name, 'total_amount' AS metric, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS value FROM clean GROUP BY 1
UNION ALL
SELECT product_name, 'quantity', coalesce(sum(quantity), 0)::DECIMAL(20, 2) FROM clean GROUP BY 1
