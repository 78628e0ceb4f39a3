-- over: silver_tickets
WITH s AS (SELECT *, upper(rtrim(journey_status, ' ')) AS st,
                  (reason_for_delay IS NULL OR trim(reason_for_delay, ' ') = '') AS blank FROM silver_tickets)
SELECT 'overnight' AS check_name, transaction_id FROM s WHERE departure_time >= arrival_time AND st <> 'CANCELLED'
UNION ALL SELECT 'delayed_no_reason', transaction_id FROM s WHERE st = 'DELAYED' AND blank
UNION ALL SELECT 'on_time_with_reason', transaction_id FROM s
          WHERE st = 'ON TIME' AND NOT blank AND upper(rtrim(reason_for_delay, ' ')) <> 'NO DELAY'
UNION ALL SELECT 'cancelled_no_reason', transaction_id FROM s WHERE st = 'CANCELLED' AND blank
UNION ALL SELECT 'cancelled_arrived', transaction_id FROM s WHERE st = 'CANCELLED' AND actual_arrival_time IS NOT NULL
UNION ALL SELECT 'arrived_bad_status', transaction_id FROM s
          WHERE actual_arrival_time >= arrival_time AND st NOT IN ('ON TIME', 'DELAYED')
UNION ALL SELECT 'same_station', transaction_id FROM s
          WHERE upper(rtrim(departure_station, ' ')) = upper(rtrim(arrival_destination, ' '))
