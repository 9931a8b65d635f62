, per AS (
    SELECT transaction_date::DATE AS date, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT date, revenue, avg(revenue::DOUBLE) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7
FROM per
