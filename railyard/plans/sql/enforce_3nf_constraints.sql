-- over: silver_tickets, station_lookup
WITH dup AS (SELECT upper(rtrim(transaction_id, ' ')) AS k FROM silver_tickets WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
     names AS (SELECT DISTINCT upper(rtrim(station_name, ' ')) AS k FROM station_lookup)
SELECT transaction_id, reason FROM (
  SELECT transaction_id,
         CASE WHEN transaction_id IS NULL OR upper(rtrim(transaction_id, ' ')) IN (SELECT k FROM dup) THEN 'duplicate_id'
              WHEN upper(rtrim(departure_station, ' ')) NOT IN (SELECT k FROM names)
                   OR upper(rtrim(arrival_destination, ' ')) NOT IN (SELECT k FROM names) THEN 'unknown_station'
              WHEN departure_time IS NULL OR arrival_time IS NULL THEN 'missing_schedule'
              WHEN journey_status IS NULL THEN 'missing_status'
              WHEN date_of_journey IS NULL THEN 'missing_journey_date'
              WHEN length(transaction_id) > 50 OR length(departure_station) > 100 OR length(arrival_destination) > 100
                   OR length(purchase_type) > 50 OR length(payment_method) > 50 OR length(railcard) > 50
                   OR length(ticket_class) > 50 OR length(ticket_type) > 50 OR length(journey_status) > 50
                   OR length(reason_for_delay) > 100 OR length(refund_request) > 10 THEN 'too_long'
         END AS reason
  FROM silver_tickets) WHERE reason IS NOT NULL
