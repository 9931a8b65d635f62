SELECT transaction_day_of_week AS day_of_week, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
       count(*) AS transactions, count(*) FILTER (WHERE is_refund = 1) AS refunds
FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1
