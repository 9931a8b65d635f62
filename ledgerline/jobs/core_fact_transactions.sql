SELECT transaction_id, first_batch_id, transaction_date, customer_id, customer_valid_from, product_name,
       quantity, price, payment_method, transaction_status, region, branch, department, city, country,
       lat, lon, has_branch
FROM facts
