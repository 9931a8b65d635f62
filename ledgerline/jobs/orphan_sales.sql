SELECT transaction_id, customer_id, first_batch_id, round(quantity * price, 2)::DECIMAL(14, 2) AS amount
FROM facts WHERE transaction_status = 'Completed' AND customer_valid_from IS NULL
