WITH lb AS (
    SELECT batch_id, row_number() OVER (ORDER BY load_ts, batch_id) AS load_seq FROM load_batches
),
tok AS (
    SELECT r.batch_id, r.line_no, lb.load_seq,
           CASE WHEN transaction_id IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE transaction_id END AS transaction_id,
           CASE WHEN transaction_date IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE transaction_date END AS transaction_date,
           CASE WHEN customer_id IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE customer_id END AS customer_id,
           CASE WHEN product_name IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE product_name END AS product_name,
           CASE WHEN quantity IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE quantity END AS quantity,
           CASE WHEN price IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE price END AS price,
           CASE WHEN payment_method IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE payment_method END AS payment_method,
           CASE WHEN transaction_status IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE transaction_status END AS transaction_status,
           CASE WHEN branch IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE branch END AS branch,
           CASE WHEN city IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE city END AS city,
           CASE WHEN country IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE country END AS country,
           CASE WHEN region IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE region END AS region,
           CASE WHEN department IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE department END AS department,
           CASE WHEN manager IN ('', 'nan', 'NaN', 'N/A', 'None', '<NA>') THEN NULL ELSE manager END AS manager,
           lat, lon
    FROM raw_transactions r JOIN lb USING (batch_id)
),
parsed AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                    THEN coalesce(try_strptime(trim(transaction_date), '%Y-%m-%d %H:%M:%S'),
                                  try_strptime(trim(transaction_date), '%Y-%m-%d')) END AS transaction_date),
           try_cast(trim(replace(price, '$', '')) AS DECIMAL(12, 2)) AS p0,
           try_cast(trim(quantity) AS DECIMAL(10, 2)) AS q0
    FROM tok
),
flagged AS (
    SELECT *, CASE WHEN p0 < 0 THEN 1 ELSE 0 END AS is_refund,
           CASE WHEN abs(p0) > 500 THEN 'High' ELSE 'Standard' END AS price_category,
           CASE WHEN abs(p0) <> 0 THEN abs(p0) END AS price2,
           CASE WHEN q0 <= 0 THEN 1 ELSE q0 END AS quantity2
    FROM parsed
),
exact AS (
    SELECT * FROM flagged
    QUALIFY row_number() OVER (PARTITION BY transaction_id, transaction_date, customer_id, product_name, quantity2,
                               price2, payment_method, transaction_status, branch, city, country, region,
                               department, manager, lat, lon ORDER BY load_seq, line_no) = 1
),
by_id AS (
    SELECT * FROM exact QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_seq, line_no) = 1
),
kept AS (SELECT * FROM by_id WHERE customer_id IS NOT NULL),
raw_med AS (
    SELECT product_name, round(quantile_cont(price2::DOUBLE, 0.5), 3)::DECIMAL(13, 3) AS m
    FROM kept WHERE product_name IS NOT NULL AND price2 IS NOT NULL GROUP BY product_name
),
step1 AS (SELECT kept.*, coalesce(price2::DECIMAL(13, 3), m) AS pf FROM kept LEFT JOIN raw_med USING (product_name)),
overall AS (SELECT round(quantile_cont(pf::DOUBLE, 0.5), 3)::DECIMAL(13, 3) AS gm FROM step1),
step2 AS (SELECT step1.*, round(coalesce(pf, gm), 2)::DECIMAL(12, 2) AS price_final FROM step1, overall),
std AS (
    SELECT upper(left(transaction_id, 1)) || lower(substr(transaction_id, 2)) AS transaction_id,
           transaction_date,
           upper(left(customer_id, 1)) || lower(substr(customer_id, 2)) AS customer_id,
           (SELECT any_value(notebook_value) FROM category_mapping m WHERE m.column_name = 'product_name'
            AND m.raw_value IS NOT DISTINCT FROM product_name) AS product_name,
           quantity2::DECIMAL(10, 2) AS quantity, price_final AS price,
           upper(left(lower(regexp_replace(payment_method, '\s+', '', 'g')), 1))
               || substr(lower(regexp_replace(payment_method, '\s+', '', 'g')), 2) AS payment_method,
           (SELECT any_value(notebook_value) FROM category_mapping m WHERE m.column_name = 'transaction_status'
            AND m.raw_value IS NOT DISTINCT FROM transaction_status) AS transaction_status,
           is_refund, price_category,
           CASE WHEN is_refund = 1 THEN 0 ELSE round(quantity2 * price_final, 2) END::DECIMAL(14, 2) AS total_amount,
           dayname(transaction_date) AS transaction_day_of_week
    FROM step2
),
edges AS (
    SELECT quantile_cont(total_amount::DOUBLE, 1 / 3) AS e1, quantile_cont(total_amount::DOUBLE, 2 / 3) AS e2
    FROM std WHERE total_amount IS NOT NULL
),
clean AS (
    SELECT std.*, CASE WHEN total_amount IS NULL THEN NULL WHEN total_amount::DOUBLE <= e1 THEN 'Low'
                       WHEN total_amount::DOUBLE <= e2 THEN 'Medium' ELSE 'High' END AS value_tier
    FROM std, edges
),
rfm_rows AS (
    SELECT * FROM clean WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND total_amount IS NOT NULL
),
ref AS (SELECT max(transaction_date) + INTERVAL 1 DAY AS ref FROM rfm_rows),
rfm_per AS (
    SELECT customer_id, floor(epoch(any_value(ref.ref) - max(transaction_date)) / 86400)::INTEGER AS recency,
           count(*)::INTEGER AS frequency, sum(total_amount)::DECIMAL(18, 2) AS monetary
    FROM rfm_rows, ref GROUP BY customer_id
),
rfm_ranked AS (
    SELECT rfm_per.*, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency, customer_id) AS rr,
           row_number() OVER (ORDER BY frequency, customer_id) AS fr,
           row_number() OVER (ORDER BY monetary, customer_id) AS mr
    FROM rfm_per
),
rfm_scored AS (
    SELECT customer_id, recency, frequency, monetary,
           (4 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (3 * (rr - 1) + n - 2) // (n - 1)) END)::INTEGER AS r_score,
           (CASE WHEN n = 1 THEN 1 ELSE greatest(1, (3 * (fr - 1) + n - 2) // (n - 1)) END)::INTEGER AS f_score,
           (CASE WHEN n = 1 THEN 1 ELSE greatest(1, (3 * (mr - 1) + n - 2) // (n - 1)) END)::INTEGER AS m_score
    FROM rfm_ranked
),
rfm AS (
    SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score,
           CASE WHEN r_score = 3 AND f_score >= 2 AND m_score >= 2 THEN 'Champions'
                WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk'
                WHEN r_score = 3 AND f_score = 1 THEN 'Newbies'
                ELSE 'Sleeping' END AS segment
    FROM rfm_scored
)
