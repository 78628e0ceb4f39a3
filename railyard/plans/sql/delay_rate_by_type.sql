-- over: enrich_tickets
SELECT ticket_type, 100.0 * avg(is_delayed_flag) AS delayed_pct FROM enrich_tickets WHERE ticket_type IS NOT NULL GROUP BY 1
