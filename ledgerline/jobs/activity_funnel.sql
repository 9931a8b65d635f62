, b AS (
    SELECT CASE WHEN recency IS NULL THEN 'unknown' WHEN recency <= 30 THEN '0-30' WHEN recency <= 60 THEN '31-60'
                WHEN recency <= 90 THEN '61-90' WHEN recency <= 180 THEN '91-180' ELSE '181+' END AS bucket, monetary
    FROM versions WHERE valid_to IS NULL
)
SELECT l.bucket, count(b.bucket) AS customers, coalesce(sum(b.monetary), 0)::DECIMAL(38, 4) AS monetary
FROM (VALUES ('0-30'), ('31-60'), ('61-90'), ('91-180'), ('181+'), ('unknown')) AS l(bucket)
LEFT JOIN b USING (bucket) GROUP BY l.bucket
