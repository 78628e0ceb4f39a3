-- over: bronze_tickets
SELECT transaction_id, journey_status FROM bronze_tickets
WHERE actual_arrival_time IS NULL AND (journey_status IS NULL OR upper(trim(journey_status, ' ')) <> 'CANCELLED')
