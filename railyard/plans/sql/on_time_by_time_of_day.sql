-- over: enrich_tickets
WITH labels AS (SELECT * FROM (VALUES ('Morning', 1), ('Afternoon', 2), ('Evening', 3), ('Night', 4)) t(time_of_day, o)),
     rates AS (SELECT time_of_day, 100.0 * avg(is_on_time_flag) AS on_time_pct FROM enrich_tickets GROUP BY 1)
SELECT l.time_of_day, on_time_pct FROM labels l LEFT JOIN rates USING (time_of_day) ORDER BY o
