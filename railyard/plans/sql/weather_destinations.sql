-- over: enrich_tickets
SELECT arrival_destination, CAST(count(*) AS BIGINT) AS tickets
FROM enrich_tickets WHERE reason_for_delay = 'Weather' AND arrival_destination IS NOT NULL GROUP BY 1
ORDER BY tickets DESC, arrival_destination ASC LIMIT 10
