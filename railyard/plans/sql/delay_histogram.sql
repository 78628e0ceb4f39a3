-- over: enrich_tickets
WITH d AS (SELECT delay_minutes AS v FROM enrich_tickets WHERE delay_minutes > 0),
     r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                  CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
           FROM d HAVING count(*) > 0),
     bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 31) t(b)),
     counted AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin, count(*) AS n
                 FROM d, r GROUP BY 1),
     m AS (SELECT avg(delay_minutes) AS mean_delay FROM enrich_tickets WHERE journey_status = 'Delayed')
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 30) AS bin_start, lo + bins.bin * ((hi - lo) / 30) AS bin_end,
       CAST(coalesce(n, 0) AS BIGINT) AS tickets, m.mean_delay
FROM bins CROSS JOIN r CROSS JOIN m LEFT JOIN counted ON counted.bin = bins.bin
ORDER BY bins.bin
