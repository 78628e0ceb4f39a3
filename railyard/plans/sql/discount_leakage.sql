-- over: enrich_tickets
WITH r AS (SELECT kind, label, CAST(rate AS DOUBLE) AS rate FROM discount_rates),
     t AS (SELECT e.ticket_type, e.railcard, e.price, e.revenue_at_risk, e.net_revenue,
                  CAST(e.price AS DOUBLE) / ((1 - coalesce(tr.rate, 0)) * (1 - coalesce(cr.rate, 0))) AS potential
           FROM enrich_tickets e
           LEFT JOIN r tr ON tr.kind = 'ticket_type'
                AND tr.label = CASE e.ticket_type WHEN 'Pre-Booked' THEN 'Advance' WHEN 'Instant-Booked' THEN 'Anytime' ELSE e.ticket_type END
           LEFT JOIN r cr ON cr.kind = 'railcard'
                AND cr.label = CASE e.railcard WHEN 'No Railcard' THEN 'None' ELSE e.railcard END)
SELECT ticket_type, railcard, CAST(count(*) AS BIGINT) AS tickets, sum(potential) AS potential_gross,
       sum(potential - CAST(price AS DOUBLE)) AS discount_loss,
       CAST(sum(revenue_at_risk) AS DECIMAL(24, 2)) AS refund_exposure, CAST(sum(net_revenue) AS DECIMAL(24, 4)) AS net_revenue
FROM t GROUP BY ticket_type, railcard
