-- over: silver_tickets
SELECT 'null_critical' AS check_name, transaction_id FROM silver_tickets
WHERE date_of_purchase IS NULL OR date_of_journey IS NULL OR departure_station IS NULL OR arrival_destination IS NULL
   OR journey_status IS NULL
UNION ALL SELECT 'far_future', transaction_id FROM silver_tickets WHERE date_of_journey > {AS_OF} + INTERVAL 12 MONTH
UNION ALL SELECT 'null_route_duration', transaction_id FROM silver_tickets
          WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL AND route_duration_minutes IS NULL
