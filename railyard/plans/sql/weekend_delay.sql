-- over: enrich_tickets
SELECT day_type, avg(delay_minutes) AS mean_delay FROM enrich_tickets GROUP BY 1
