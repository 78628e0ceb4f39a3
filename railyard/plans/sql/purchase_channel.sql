-- over: enrich_tickets
SELECT purchase_type, CAST(count(*) AS BIGINT) AS tickets, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM enrich_tickets WHERE purchase_type IS NOT NULL GROUP BY 1
