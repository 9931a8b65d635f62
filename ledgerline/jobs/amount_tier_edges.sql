, e AS (
    SELECT quantile_cont(total_amount::DOUBLE, 1 / 3) AS e1, quantile_cont(total_amount::DOUBLE, 2 / 3) AS e2
    FROM clean WHERE total_amount IS NOT NULL
), t AS (
    SELECT CASE WHEN total_amount::DOUBLE <= e1 THEN 'Low' WHEN total_amount::DOUBLE <= e2 THEN 'Medium'
                ELSE 'High' END AS value_tier
    FROM clean, e WHERE total_amount IS NOT NULL
)
SELECT l.value_tier, CASE l.value_tier WHEN 'Low' THEN e.e1 WHEN 'Medium' THEN e.e2 END AS upper_edge,
       (SELECT count(*) FROM t WHERE t.value_tier = l.value_tier) AS lines
FROM (VALUES ('Low'), ('Medium'), ('High')) AS l(value_tier), e
