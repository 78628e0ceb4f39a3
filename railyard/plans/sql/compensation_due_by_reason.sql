-- over: enrich_tickets
WITH rows AS (SELECT reason_for_delay, price * compensation_factor AS due FROM enrich_tickets WHERE refund_request = 'Yes')
SELECT reason_for_delay, CAST(sum(due) AS DECIMAL(24, 4)) AS amount_due,
       (SELECT CAST(sum(due) AS DECIMAL(24, 4)) FROM rows) AS total_due
FROM rows WHERE reason_for_delay IS NOT NULL GROUP BY 1
ORDER BY amount_due DESC, reason_for_delay ASC LIMIT 5
