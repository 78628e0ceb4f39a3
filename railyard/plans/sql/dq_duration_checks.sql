-- over: silver_tickets
WITH s AS (SELECT *, upper(rtrim(journey_status, ' ')) AS st FROM silver_tickets)
SELECT 'negative_duration' AS check_name, transaction_id FROM s WHERE route_duration_minutes < 0
UNION ALL SELECT 'long_duration', transaction_id FROM s WHERE route_duration_minutes > 720
UNION ALL SELECT 'null_actual_duration', transaction_id FROM s
          WHERE departure_time IS NOT NULL AND actual_arrival_time IS NOT NULL AND st <> 'CANCELLED' AND actual_duration_minutes IS NULL
UNION ALL SELECT 'cancelled_duration', transaction_id FROM s WHERE st = 'CANCELLED' AND actual_duration_minutes IS NOT NULL
UNION ALL SELECT 'null_delay', transaction_id FROM s
          WHERE arrival_time IS NOT NULL AND actual_arrival_time IS NOT NULL AND st <> 'CANCELLED' AND delay_duration_minutes IS NULL
UNION ALL SELECT 'delayed_without_delay', transaction_id FROM s
          WHERE st = 'DELAYED' AND (delay_duration_minutes IS NULL OR delay_duration_minutes <= 0)
