, sel AS (
    SELECT s.*, s.product_name IN ('Laptop', 'Tablet') AND coalesce(v.segment IN ('At Risk'), false) AS picked
    FROM sales s LEFT JOIN (SELECT customer_id, segment FROM versions WHERE valid_to IS NULL) v USING (customer_id)
)
SELECT coalesce(sum(quantity * price) FILTER (WHERE picked), 0)::DECIMAL(38, 4) AS revenue,
       count(DISTINCT transaction_id) FILTER (WHERE picked) AS orders,
       coalesce(sum(quantity * price) FILTER (WHERE picked)::DOUBLE
                / nullif(count(DISTINCT transaction_id) FILTER (WHERE picked), 0), 0) AS average_order_value,
       count(DISTINCT customer_id) FILTER (WHERE picked) AS customers,
       coalesce(sum(quantity * price) FILTER (WHERE picked)::DOUBLE / nullif(sum(quantity * price), 0), 0) AS share_of_all
FROM sel
