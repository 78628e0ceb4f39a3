-- over: enrich_tickets
WITH rows AS (SELECT time_of_day, reason_for_delay FROM enrich_tickets
              WHERE journey_status IN ('Delayed', 'Cancelled') AND time_of_day IS NOT NULL AND reason_for_delay IS NOT NULL),
     pairs AS (SELECT t.time_of_day, r.reason_for_delay
               FROM (SELECT DISTINCT time_of_day FROM rows) t CROSS JOIN (SELECT DISTINCT reason_for_delay FROM rows) r),
     counts AS (SELECT time_of_day, reason_for_delay, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT p.time_of_day, p.reason_for_delay,
       100.0 * coalesce(n, 0) / sum(coalesce(n, 0)) OVER (PARTITION BY p.time_of_day) AS pct
FROM pairs p LEFT JOIN counts c USING (time_of_day, reason_for_delay)
