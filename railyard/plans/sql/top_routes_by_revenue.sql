-- over: enrich_tickets
SELECT route_name, CAST(sum(net_revenue) AS DECIMAL(24, 4)) AS net_revenue
FROM enrich_tickets WHERE route_name IS NOT NULL GROUP BY 1 ORDER BY net_revenue DESC, route_name ASC LIMIT 5
