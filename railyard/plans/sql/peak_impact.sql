-- over: enrich_tickets
SELECT peak_hour_flag, avg(delay_minutes) AS mean_delay, CAST(sum(net_revenue) AS DECIMAL(24, 4)) AS net_revenue
FROM enrich_tickets GROUP BY 1
