-- over: enrich_tickets
SELECT ticket_type, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM enrich_tickets WHERE ticket_type IS NOT NULL GROUP BY 1 ORDER BY avg_price DESC
