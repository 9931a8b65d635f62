, seg AS (
    SELECT s.*, v.segment FROM sales s
    LEFT JOIN (SELECT customer_id, segment FROM versions WHERE valid_to IS NULL) v USING (customer_id)
), per AS (
    SELECT segment, count(DISTINCT customer_id) AS customers, sum(quantity * price)::DECIMAL(38, 4) AS revenue
    FROM seg GROUP BY segment
)
SELECT segment, customers, customers::DOUBLE / sum(customers) OVER () AS customer_share, revenue,
       revenue::DOUBLE / sum(revenue) OVER () AS revenue_share, revenue::DOUBLE / customers AS revenue_per_customer
FROM per
