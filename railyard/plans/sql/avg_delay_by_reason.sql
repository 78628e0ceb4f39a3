-- over: enrich_tickets
SELECT reason_for_delay, avg(delay_minutes) AS mean_delay
FROM enrich_tickets WHERE journey_status = 'Delayed' AND reason_for_delay IS NOT NULL GROUP BY 1 ORDER BY mean_delay DESC
