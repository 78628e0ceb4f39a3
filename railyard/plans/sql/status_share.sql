-- over: enrich_tickets
SELECT journey_status, CAST(count(*) AS BIGINT) AS tickets,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM enrich_tickets WHERE journey_status IS NOT NULL
GROUP BY journey_status
