-- over: silver_tickets
SELECT 'bad_price' AS check_name, transaction_id FROM silver_tickets WHERE price IS NULL OR price <= 0
UNION ALL SELECT 'bought_after_journey', transaction_id FROM silver_tickets WHERE date_of_purchase > date_of_journey
UNION ALL SELECT 'bought_after_departure', transaction_id FROM silver_tickets
          WHERE date_of_purchase = date_of_journey AND time_of_purchase >= departure_time
