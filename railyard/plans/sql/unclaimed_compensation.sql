-- over: enrich_tickets
SELECT 'unclaimed' AS measure,
       CAST(coalesce(sum(price * compensation_factor) FILTER (WHERE delay_minutes >= 15 AND refund_request = 'No'), 0) AS DECIMAL(24, 4)) AS amount
FROM enrich_tickets
UNION ALL
SELECT 'paid', CAST(coalesce(sum(price * compensation_factor) FILTER (WHERE refund_request = 'Yes'), 0) AS DECIMAL(24, 4))
FROM enrich_tickets
