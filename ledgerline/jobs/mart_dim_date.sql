SELECT DISTINCT strftime(transaction_date, '%Y%m%d')::INTEGER AS date_id, transaction_date::DATE AS date,
       year(transaction_date)::INTEGER AS year, quarter(transaction_date)::INTEGER AS quarter,
       month(transaction_date)::INTEGER AS month, monthname(transaction_date) AS month_name,
       dayname(transaction_date) AS day_of_week, isodow(transaction_date) >= 6 AS is_weekend
FROM facts
