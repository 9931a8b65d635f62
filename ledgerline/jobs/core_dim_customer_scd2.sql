SELECT customer_id, valid_from, valid_to, valid_to IS NULL AS is_current, value_tier, segment FROM versions
