SELECT row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS rank, customer_id, segment, recency,
       monetary,
       CASE WHEN recency IS NULL THEN NULL WHEN recency < 30 THEN 'none' WHEN recency <= 90 THEN 'warning'
            ELSE 'critical' END AS severity
FROM versions WHERE valid_to IS NULL AND segment IN ('At Risk', 'Sleeping')
ORDER BY rank LIMIT 50
