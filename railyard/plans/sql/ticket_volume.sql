-- over: enrich_tickets
SELECT ticket_type, CAST(count(*) AS BIGINT) AS tickets FROM enrich_tickets WHERE ticket_type IS NOT NULL GROUP BY 1
UNION ALL SELECT 'Total', CAST(count(*) AS BIGINT) FROM enrich_tickets
