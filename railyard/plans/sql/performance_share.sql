-- over: enrich_tickets
WITH labels AS (SELECT * FROM (VALUES ('Good', 1), ('Average', 2), ('Poor', 3)) t(journey_performance, o)),
     counts AS (SELECT journey_performance, count(*) AS n FROM enrich_tickets
                WHERE journey_performance IS NOT NULL GROUP BY 1)
SELECT l.journey_performance, CAST(c.n AS BIGINT) AS tickets, 100.0 * c.n / (SELECT sum(n) FROM counts) AS share_pct
FROM labels l LEFT JOIN counts c USING (journey_performance) ORDER BY l.o
