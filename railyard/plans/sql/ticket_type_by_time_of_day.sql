-- over: enrich_tickets
WITH rows AS (SELECT time_of_day, ticket_type FROM enrich_tickets WHERE time_of_day IS NOT NULL AND ticket_type IS NOT NULL),
     times AS (SELECT * FROM (VALUES ('Morning'), ('Afternoon'), ('Evening'), ('Night')) t(time_of_day)),
     pairs AS (SELECT t.time_of_day, y.ticket_type FROM times t CROSS JOIN (SELECT DISTINCT ticket_type FROM rows) y),
     counts AS (SELECT time_of_day, ticket_type, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT p.time_of_day, p.ticket_type,
       CASE WHEN sum(coalesce(n, 0)) OVER (PARTITION BY p.time_of_day) > 0
            THEN 100.0 * coalesce(n, 0) / sum(coalesce(n, 0)) OVER (PARTITION BY p.time_of_day) END AS pct
FROM pairs p LEFT JOIN counts c USING (time_of_day, ticket_type)
