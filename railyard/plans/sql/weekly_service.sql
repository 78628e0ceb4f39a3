-- over: enrich_tickets
SELECT week_start, CAST(count(*) AS BIGINT) AS tickets, 100.0 * avg(is_on_time_flag) AS on_time_pct,
       100.0 * avg(is_on_time_flag) < 90 AS below_target
FROM (SELECT *, CAST(date_of_journey - CAST(isodow(date_of_journey) - 1 AS INTEGER) AS DATE) AS week_start FROM enrich_tickets
      WHERE date_of_journey IS NOT NULL)
GROUP BY week_start
