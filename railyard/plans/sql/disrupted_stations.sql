-- over: enrich_tickets
SELECT departure_station, tickets, disrupted, 100.0 * disrupted / tickets AS disruption_rate_pct
FROM (SELECT departure_station, CAST(count(transaction_id) AS BIGINT) AS tickets,
             CAST(count_if(journey_status IN ('Delayed', 'Cancelled')) AS BIGINT) AS disrupted
      FROM enrich_tickets WHERE departure_station IS NOT NULL GROUP BY departure_station)
WHERE tickets > 100
ORDER BY disruption_rate_pct DESC, departure_station ASC
LIMIT 10
