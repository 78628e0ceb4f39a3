-- over: enrich_tickets
SELECT date_of_journey, 100.0 * avg(is_on_time_flag) AS on_time_pct,
       avg(100.0 * avg(is_on_time_flag)) OVER () AS mean_daily_pct
FROM enrich_tickets WHERE date_of_journey IS NOT NULL GROUP BY 1
