-- over: bronze_tickets
WITH b AS (SELECT *, upper(trim(journey_status, {WS})) AS st, upper(trim(refund_request, {WS})) AS rf,
                  trim(reason_for_delay, {WS}) AS rs FROM bronze_tickets)
SELECT 'delayed_not_late' AS rule, transaction_id FROM b WHERE st = 'DELAYED' AND actual_arrival_time <= arrival_time
UNION ALL SELECT 'on_time_refund', transaction_id FROM b WHERE st = 'ON TIME' AND rf IN ('YES', 'Y')
UNION ALL SELECT 'on_time_reason', transaction_id FROM b WHERE st = 'ON TIME' AND rs IS NOT NULL AND rs <> ''
