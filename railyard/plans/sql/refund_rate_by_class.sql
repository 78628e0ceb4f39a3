-- over: enrich_tickets
SELECT ticket_class, CAST(count(*) AS BIGINT) AS tickets, 100.0 * count_if(refund_request = 'Yes') / count(*) AS refund_rate_pct
FROM enrich_tickets WHERE journey_status IS DISTINCT FROM 'On Time' AND ticket_class IS NOT NULL GROUP BY 1
