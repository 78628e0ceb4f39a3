-- over: enrich_tickets
SELECT route_name, tickets, disrupted, 100.0 * disrupted / tickets AS disruption_rate_pct
FROM (SELECT route_name, CAST(count(transaction_id) AS BIGINT) AS tickets,
             CAST(count_if(journey_status IN ('Delayed', 'Cancelled')) AS BIGINT) AS disrupted
      FROM enrich_tickets WHERE route_name IS NOT NULL GROUP BY route_name)
WHERE tickets > 50
ORDER BY disruption_rate_pct DESC, route_name ASC
LIMIT 10
