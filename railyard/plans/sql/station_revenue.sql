-- over: enrich_tickets
SELECT departure_station, CAST(sum(net_revenue) AS DECIMAL(24, 4)) AS net_revenue
FROM enrich_tickets WHERE departure_station IS NOT NULL GROUP BY 1 ORDER BY net_revenue DESC
