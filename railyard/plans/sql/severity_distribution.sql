-- over: enrich_tickets
WITH labels AS (SELECT * FROM (VALUES ('On Schedule', 1), ('Almost On Time', 2), ('Delayed', 3), ('Heavily Delayed', 4), ('Critical Delay', 5)) t(delay_severity, o)),
     counts AS (SELECT delay_severity, count(*) AS n FROM enrich_tickets GROUP BY 1)
SELECT l.delay_severity, CAST(coalesce(n, 0) AS BIGINT) AS tickets FROM labels l LEFT JOIN counts USING (delay_severity) ORDER BY o
