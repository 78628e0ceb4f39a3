-- over: enrich_tickets
SELECT journey_status, CAST(sum(price) AS DECIMAL(24, 2)) AS at_risk
FROM enrich_tickets WHERE refund_request = 'Yes' AND journey_status IS NOT NULL GROUP BY 1
UNION ALL
SELECT 'Total', CAST(coalesce(sum(price), 0) AS DECIMAL(24, 2)) FROM enrich_tickets WHERE refund_request = 'Yes'
