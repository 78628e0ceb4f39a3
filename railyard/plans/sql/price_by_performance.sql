-- over: enrich_tickets
WITH r AS (SELECT journey_performance, CAST(price AS DOUBLE) AS p FROM enrich_tickets
           WHERE price IS NOT NULL AND journey_performance IS NOT NULL),
     q AS (SELECT journey_performance, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median,
                  quantile_cont(p, 0.75) AS q3 FROM r GROUP BY 1),
     f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.journey_performance, q1, median, q3,
       min(p) FILTER (WHERE p >= lo) AS lower_whisker, max(p) FILTER (WHERE p <= hi) AS upper_whisker,
       CAST(count_if(p < lo OR p > hi) AS BIGINT) AS outliers
FROM f JOIN r USING (journey_performance)
GROUP BY f.journey_performance, q1, median, q3
