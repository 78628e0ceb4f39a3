-- over: enrich_tickets
WITH d AS (SELECT delay_minutes AS v FROM enrich_tickets WHERE delay_minutes > 0),
     s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM d),
     h AS (SELECT n, sd * pow(n, -0.2) AS bw, lo, hi FROM s WHERE n >= 2 AND sd > 0),
     g AS (SELECT CAST(p AS INTEGER) AS point, (lo - 3 * bw) + (p - 1) * ((hi + 3 * bw) - (lo - 3 * bw)) / 199 AS x, bw, n
           FROM h, range(1, 201) t(p)),
     m AS (SELECT max(delay_minutes) AS max_delay FROM enrich_tickets WHERE journey_status = 'Delayed')
SELECT g.point, g.x, sum(exp(-pow((g.x - d.v) / g.bw, 2) / 2)) / (g.n * g.bw * sqrt(2 * pi())) AS density, m.max_delay
FROM g CROSS JOIN d CROSS JOIN m
GROUP BY g.point, g.x, g.bw, g.n, m.max_delay
ORDER BY g.point
