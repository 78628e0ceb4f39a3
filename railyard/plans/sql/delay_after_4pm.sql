-- over: enrich_tickets
SELECT CASE WHEN departure_time // 3600 >= 16 THEN 'After 4 PM' ELSE 'Before 4 PM' END AS period,
       avg(delay_minutes) AS mean_delay
FROM enrich_tickets GROUP BY 1
