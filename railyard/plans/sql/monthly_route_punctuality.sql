-- over: enrich_tickets
SELECT route_name, CAST(date_trunc('month', date_of_journey) AS DATE) AS journey_month, CAST(count(*) AS BIGINT) AS tickets,
       100.0 * avg(is_on_time_flag) AS on_time_pct, 100.0 * avg(is_delayed_flag) AS delayed_pct,
       100.0 * avg(is_cancelled_flag) AS cancelled_pct, avg(delay_minutes) AS mean_delay
FROM enrich_tickets WHERE route_name IS NOT NULL AND date_of_journey IS NOT NULL
GROUP BY 1, 2
