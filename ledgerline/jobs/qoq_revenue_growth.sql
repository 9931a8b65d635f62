, per AS (
    SELECT year(transaction_date)::INTEGER AS year, quarter(transaction_date)::INTEGER AS quarter,
           year(transaction_date) * 4 + quarter(transaction_date) - 1 AS q,
           sum(quantity * price)::DECIMAL(38, 4) AS revenue
    FROM sales GROUP BY ALL
)
SELECT a.year, a.quarter, a.revenue, b.revenue AS previous_revenue,
       100 * (a.revenue::DOUBLE / nullif(b.revenue, 0)::DOUBLE - 1) AS growth_pct
FROM per a LEFT JOIN per b ON b.q = a.q - 1
