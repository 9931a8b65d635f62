, per AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
           count(transaction_id) AS transactions, count(DISTINCT customer_id) AS customers
    FROM clean WHERE transaction_date IS NOT NULL AND strftime(transaction_date, '%Y-%m') NOT LIKE '2025%'
    GROUP BY 1
), r AS (
    SELECT *, revenue::DOUBLE / nullif(transactions, 0) AS atv, revenue::DOUBLE / nullif(customers, 0) AS arpu FROM per
)
SELECT month, revenue, transactions, customers, atv, arpu,
       100 * (atv / nullif(lag(atv) OVER (ORDER BY month), 0) - 1) AS atv_change_pct,
       100 * (arpu / nullif(lag(arpu) OVER (ORDER BY month), 0) - 1) AS arpu_change_pct
FROM r
