, long AS (
    SELECT 'quantity' AS measure, quantity::DOUBLE AS v FROM prepared
    UNION ALL SELECT 'price', price::DOUBLE FROM prepared
    UNION ALL SELECT 'amount', (quantity * price)::DOUBLE FROM prepared
)
SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max, count(*) FILTER (WHERE v = 0) AS zeros
FROM long GROUP BY measure
