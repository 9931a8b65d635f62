, q AS (
    SELECT product_name, count(*) AS n, quantile_cont(total_amount::DOUBLE, 0.25) AS q1,
           quantile_cont(total_amount::DOUBLE, 0.5) AS median, quantile_cont(total_amount::DOUBLE, 0.75) AS q3
    FROM clean WHERE total_amount IS NOT NULL GROUP BY product_name
)
SELECT q.product_name, q.n, q.q1, q.median, q.q3,
       min(c.total_amount::DOUBLE) FILTER (WHERE c.total_amount::DOUBLE >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(c.total_amount::DOUBLE) FILTER (WHERE c.total_amount::DOUBLE <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE c.total_amount::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR c.total_amount::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN clean c USING (product_name)
WHERE c.total_amount IS NOT NULL
GROUP BY q.product_name, q.n, q.q1, q.median, q.q3
