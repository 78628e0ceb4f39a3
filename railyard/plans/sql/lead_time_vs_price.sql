-- over: enrich_tickets
WITH r AS (SELECT CAST(lead_time_days AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y FROM enrich_tickets
           WHERE lead_time_days IS NOT NULL AND price IS NOT NULL),
     s AS (SELECT count(*) AS n, covar_samp(x, y) AS cxy, var_samp(x) AS vx, stddev_samp(x) AS sx, stddev_samp(y) AS sy,
                  avg(x) AS mx, avg(y) AS my FROM r)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN cxy / (sx * sy) END AS correlation,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - (cxy / vx) * mx END AS intercept
FROM s
