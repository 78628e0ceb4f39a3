-- over: enrich_tickets
WITH rows AS (SELECT payment_method, revenue_tier FROM enrich_tickets WHERE payment_method IS NOT NULL AND revenue_tier IS NOT NULL),
     tiers AS (SELECT * FROM (VALUES ('Budget'), ('Standard'), ('Premium'), ('Luxury')) t(revenue_tier)),
     pairs AS (SELECT m.payment_method, t.revenue_tier FROM (SELECT DISTINCT payment_method FROM rows) m CROSS JOIN tiers t),
     counts AS (SELECT payment_method, revenue_tier, count(*) AS n FROM rows GROUP BY 1, 2),
     seen AS (SELECT DISTINCT revenue_tier FROM rows)
SELECT p.payment_method, p.revenue_tier,
       CASE WHEN p.revenue_tier IN (SELECT revenue_tier FROM seen)
            THEN 100.0 * coalesce(n, 0) / sum(coalesce(n, 0)) OVER (PARTITION BY p.payment_method) END AS pct
FROM pairs p LEFT JOIN counts c USING (payment_method, revenue_tier)
