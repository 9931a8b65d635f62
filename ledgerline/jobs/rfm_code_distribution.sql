SELECT rfm_score, segment, count(*) AS customers, coalesce(sum(monetary), 0)::DECIMAL(28, 2) AS monetary
FROM rfm GROUP BY ALL
