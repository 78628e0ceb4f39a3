-- over: enrich_tickets
WITH labels AS (SELECT * FROM (VALUES ('Almost On Time', 1), ('Delayed', 2), ('Heavily Delayed', 3), ('Critical Delay', 4)) t(delay_severity, o)),
     rates AS (SELECT delay_severity, count(*) AS n, count_if(refund_request = 'Yes') AS y FROM enrich_tickets
               WHERE journey_status = 'Delayed' GROUP BY 1)
SELECT l.delay_severity, CAST(n AS BIGINT) AS tickets, 100.0 * y / n AS refund_rate_pct
FROM labels l LEFT JOIN rates USING (delay_severity) ORDER BY o
