SELECT count(DISTINCT s.customer_id) FILTER (WHERE v.segment = 'At Risk') AS current_only,
       count(DISTINCT s.customer_id) FILTER (WHERE s.customer_id IN
           (SELECT customer_id FROM versions WHERE segment = 'At Risk')) AS any_version
FROM sales s LEFT JOIN (SELECT customer_id, segment FROM versions WHERE valid_to IS NULL) v USING (customer_id)
