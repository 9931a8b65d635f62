, act AS (
    SELECT DISTINCT customer_id, year(transaction_date) * 12 + month(transaction_date) AS m FROM sales
), c AS (
    SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS c FROM act
), cells AS (
    SELECT c, m - c AS month_offset, count(*) AS customers FROM c GROUP BY ALL
)
SELECT printf('%04d-%02d', (c - 1) // 12, (c - 1) % 12 + 1) AS cohort_month, month_offset::INTEGER AS month_offset,
       customers, customers::DOUBLE / max(CASE WHEN month_offset = 0 THEN customers END) OVER (PARTITION BY c) AS retention
FROM cells
