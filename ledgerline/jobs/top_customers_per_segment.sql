SELECT segment, rank::INTEGER AS rank, customer_id, recency, frequency, monetary FROM (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY monetary DESC, customer_id) AS rank FROM rfm
) WHERE rank <= 5
