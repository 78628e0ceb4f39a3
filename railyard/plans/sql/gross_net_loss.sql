-- over: enrich_tickets
WITH t AS (SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(24, 4)) AS gross,
                  CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(24, 4)) AS net FROM enrich_tickets)
SELECT 'Gross Revenue' AS metric, gross AS value FROM t
UNION ALL SELECT 'Net Revenue', net FROM t
UNION ALL SELECT 'Losses (Compensations)', CAST(gross - net AS DECIMAL(24, 4)) FROM t
