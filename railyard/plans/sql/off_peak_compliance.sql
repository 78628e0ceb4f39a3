-- over: enrich_tickets
SELECT 'Violation' AS compliance,
       CAST(count_if(ticket_type = 'Off-Peak' AND peak_hour_flag = 'Peak') AS BIGINT) AS tickets FROM enrich_tickets
UNION ALL
SELECT 'Compliant', CAST(count(*) - count_if(ticket_type = 'Off-Peak' AND peak_hour_flag = 'Peak') AS BIGINT) FROM enrich_tickets
