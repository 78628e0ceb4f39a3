-- over: enrich_tickets
SELECT ticket_type, CAST(loss AS DECIMAL(24, 4)) AS loss,
       CASE WHEN sum(loss) OVER () <> 0 THEN 100.0 * CAST(loss AS DOUBLE) / CAST(sum(loss) OVER () AS DOUBLE) END AS share_pct
FROM (SELECT ticket_type, sum(price - net_revenue) AS loss FROM enrich_tickets
      WHERE ticket_type IS NOT NULL GROUP BY 1)
ORDER BY loss DESC
