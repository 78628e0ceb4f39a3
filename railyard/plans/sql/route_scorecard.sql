-- over: enrich_tickets
WITH base AS (SELECT route_name, CAST(count(*) AS BIGINT) AS tickets, CAST(sum(net_revenue) AS DECIMAL(24, 4)) AS net_revenue,
                     100.0 * avg(is_delayed_flag) AS delayed_pct, 100.0 * avg(is_cancelled_flag) AS cancelled_pct
              FROM enrich_tickets WHERE route_name IS NOT NULL GROUP BY 1),
     causes AS (SELECT route_name, reason_for_delay, count(*) AS n FROM enrich_tickets
                WHERE route_name IS NOT NULL AND journey_status IN ('Delayed', 'Cancelled') AND reason_for_delay IS NOT NULL
                GROUP BY 1, 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY route_name ORDER BY n DESC, reason_for_delay ASC) AS rk,
                       sum(n) OVER (PARTITION BY route_name) AS total FROM causes)
SELECT b.*, r.reason_for_delay AS main_cause, 100.0 * r.n / r.total AS main_cause_share_pct
FROM base b LEFT JOIN ranked r ON r.route_name = b.route_name AND r.rk = 1
