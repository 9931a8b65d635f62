SELECT avg(recency) FILTER (WHERE recency > 90) AS avg_days_inactive,
       count(*) FILTER (WHERE recency > 90) AS overdue_customers,
       coalesce(sum(monetary) FILTER (WHERE recency > 90), 0)::DECIMAL(38, 4) AS at_risk_revenue,
       count(*) AS customers
FROM versions WHERE valid_to IS NULL
