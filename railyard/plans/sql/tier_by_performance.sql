-- over: enrich_tickets
WITH rows AS (SELECT revenue_tier, journey_performance FROM enrich_tickets
              WHERE revenue_tier IS NOT NULL AND journey_performance IS NOT NULL),
     tiers AS (SELECT * FROM (VALUES ('Budget'), ('Standard'), ('Premium'), ('Luxury')) t(revenue_tier)),
     ratings AS (SELECT * FROM (VALUES ('Good'), ('Average'), ('Poor')) t(journey_performance)),
     counts AS (SELECT revenue_tier, journey_performance, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT t.revenue_tier, g.journey_performance,
       CASE WHEN t.revenue_tier IN (SELECT revenue_tier FROM rows) AND g.journey_performance IN (SELECT journey_performance FROM rows)
            THEN 100.0 * coalesce(n, 0) / sum(coalesce(n, 0)) OVER (PARTITION BY t.revenue_tier) END AS pct
FROM tiers t CROSS JOIN ratings g LEFT JOIN counts c ON c.revenue_tier = t.revenue_tier AND c.journey_performance = g.journey_performance
