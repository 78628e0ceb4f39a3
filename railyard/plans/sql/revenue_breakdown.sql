-- over: enrich_tickets
WITH by_type AS (SELECT 'ticket_type' AS dimension, ticket_type AS value, sum(net_revenue) AS net
                 FROM enrich_tickets WHERE ticket_type IS NOT NULL GROUP BY 2),
     by_class AS (SELECT 'ticket_class' AS dimension, ticket_class AS value, sum(net_revenue) AS net
                  FROM enrich_tickets WHERE ticket_class IS NOT NULL GROUP BY 2),
     by_tier AS (SELECT 'revenue_tier' AS dimension, revenue_tier AS value, sum(net_revenue) AS net
                 FROM enrich_tickets WHERE revenue_tier IS NOT NULL GROUP BY 2),
     tiers AS (SELECT * FROM (VALUES ('Budget'), ('Standard'), ('Premium'), ('Luxury')) t(value))
SELECT dimension, value, CAST(net AS DECIMAL(24, 4)) AS net_revenue,
       100.0 * CAST(net AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY dimension) AS DOUBLE) AS share_pct
FROM (SELECT * FROM by_type UNION ALL SELECT * FROM by_class) u
UNION ALL
SELECT 'revenue_tier', tiers.value, CAST(b.net AS DECIMAL(24, 4)),
       100.0 * CAST(b.net AS DOUBLE) / CAST((SELECT sum(net) FROM by_tier) AS DOUBLE)
FROM tiers LEFT JOIN by_tier b USING (value)
