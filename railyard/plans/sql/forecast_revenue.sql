-- over: enrich_tickets
WITH daily AS (SELECT route_name, date_of_journey AS d, CAST(sum(net_revenue) AS DOUBLE) AS y FROM enrich_tickets
               WHERE route_name IS NOT NULL AND date_of_journey <= {AS_OF} GROUP BY 1, 2),
     firsts AS (SELECT route_name, min(d) AS first_d FROM daily GROUP BY 1),
     pts AS (SELECT daily.*, CAST(d - first_d AS DOUBLE) AS t, first_d FROM daily JOIN firsts USING (route_name)),
     fit AS (SELECT route_name, first_d, count(*) AS n, sum(t) AS st, sum(y) AS sy, sum(t * t) AS stt, sum(t * y) AS sty
             FROM pts GROUP BY 1, 2),
     coef AS (SELECT route_name, first_d,
                     CASE WHEN n > 1 AND n * stt - st * st <> 0 THEN (n * sty - st * sy) / (n * stt - st * st) ELSE 0 END AS b, n, st, sy
              FROM fit),
     ab AS (SELECT route_name, first_d, b, (sy - b * st) / n AS a FROM coef),
     effects AS (SELECT p.route_name, isodow(p.d) AS wd, avg(p.y - (ab.a + ab.b * p.t)) AS effect
                 FROM pts p JOIN ab USING (route_name) GROUP BY 1, 2),
     last AS (SELECT max(date_of_journey) AS last_d FROM enrich_tickets WHERE date_of_journey <= {AS_OF})
SELECT ab.route_name, CAST(last_d + CAST(k AS INTEGER) AS DATE) AS forecast_date,
       ab.a + ab.b * CAST((last_d + CAST(k AS INTEGER)) - first_d AS DOUBLE) + coalesce(e.effect, 0) AS forecast
FROM ab CROSS JOIN last CROSS JOIN range(1, 29) AS h(k)
LEFT JOIN effects e ON e.route_name = ab.route_name AND e.wd = isodow(CAST(last_d + CAST(k AS INTEGER) AS DATE))
