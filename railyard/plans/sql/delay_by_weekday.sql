-- over: enrich_tickets
WITH labels AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5), ('Saturday', 6), ('Sunday', 7)) t(day_name, o)),
     means AS (SELECT day_name, avg(delay_minutes) AS mean_delay FROM enrich_tickets GROUP BY 1)
SELECT l.day_name, mean_delay FROM labels l LEFT JOIN means USING (day_name) ORDER BY o
