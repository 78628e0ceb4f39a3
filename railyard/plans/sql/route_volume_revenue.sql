-- over: enrich_tickets
SELECT route_name, CAST(count(*) AS BIGINT) AS tickets, CAST(sum(net_revenue) AS DECIMAL(24, 4)) AS net_revenue
FROM enrich_tickets WHERE route_name IS NOT NULL GROUP BY route_name
ORDER BY tickets DESC, route_name ASC LIMIT 10
