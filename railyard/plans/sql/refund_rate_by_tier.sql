-- over: enrich_tickets
WITH labels AS (SELECT * FROM (VALUES ('Budget', 1), ('Standard', 2), ('Premium', 3), ('Luxury', 4)) t(revenue_tier, o)),
     rates AS (SELECT revenue_tier, count(*) AS n, count_if(refund_request = 'Yes') AS y FROM enrich_tickets
               WHERE journey_status IS DISTINCT FROM 'On Time' GROUP BY 1)
SELECT l.revenue_tier, CAST(n AS BIGINT) AS tickets, 100.0 * y / n AS refund_rate_pct
FROM labels l LEFT JOIN rates USING (revenue_tier) ORDER BY o
