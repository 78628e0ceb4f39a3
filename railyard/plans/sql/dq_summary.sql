-- over: silver_tickets
WITH s AS (SELECT *, upper(rtrim(departure_station, ' ')) AS o, upper(rtrim(arrival_destination, ' ')) AS d,
                  upper(rtrim(journey_status, ' ')) AS st FROM silver_tickets),
     services AS (SELECT o, d, date_of_journey, departure_time, max(CAST(st = 'DELAYED' AS INTEGER)) AS delayed,
                         max(CAST(st = 'CANCELLED' AS INTEGER)) AS cancelled,
                         max(CAST(delay_duration_minutes IS NULL AS INTEGER)) AS null_delay
                  FROM s GROUP BY o, d, date_of_journey, departure_time),
     comp AS (SELECT DISTINCT o, d, date_of_journey, departure_time, compensation_factor FROM s WHERE compensation_factor > 0)
SELECT 'Total Records' AS metric, CAST((SELECT count(*) FROM s) AS BIGINT) AS value
UNION ALL SELECT 'Records with NULL Transaction_ID', (SELECT count(*) FROM s WHERE transaction_id IS NULL)
UNION ALL SELECT 'Records with Negative Price', (SELECT count(*) FROM s WHERE price < 0)
UNION ALL SELECT 'Number_of_journeys', (SELECT count(*) FROM services)
UNION ALL SELECT 'Delayed Journeys', (SELECT coalesce(sum(delayed), 0) FROM services)
UNION ALL SELECT 'Cancelled Journeys', (SELECT coalesce(sum(cancelled), 0) FROM services)
UNION ALL SELECT 'Refund Requests', (SELECT count(*) FROM s WHERE upper(rtrim(refund_request, ' ')) = 'YES')
UNION ALL SELECT 'NULL Route Duration', (SELECT count(*) FROM s WHERE route_duration_minutes IS NULL)
UNION ALL SELECT 'NULL Delay Duration', (SELECT coalesce(sum(null_delay), 0) FROM services)
UNION ALL SELECT 'Journeys with Compensation', (SELECT count(*) FROM comp)
UNION ALL SELECT 'Total Original Revenue', (SELECT CAST(trunc(sum(price)) AS BIGINT) FROM s)
UNION ALL SELECT 'Total Revenue After Refund', (SELECT CAST(trunc(sum(price_after_refund)) AS BIGINT) FROM s)
UNION ALL SELECT 'Total Compensation Paid', (SELECT CAST(trunc(sum(price - price_after_refund)) AS BIGINT) FROM s)
