-- over: silver_tickets
WITH cells AS (
  SELECT 'purchase_type' AS column_name, purchase_type AS value FROM silver_tickets
  UNION ALL SELECT 'payment_method', payment_method FROM silver_tickets
  UNION ALL SELECT 'railcard', railcard FROM silver_tickets
  UNION ALL SELECT 'ticket_class', ticket_class FROM silver_tickets
  UNION ALL SELECT 'ticket_type', ticket_type FROM silver_tickets
  UNION ALL SELECT 'journey_status', journey_status FROM silver_tickets
  UNION ALL SELECT 'refund_request', refund_request FROM silver_tickets)
SELECT column_name, min(value) AS value, CAST(count(*) AS BIGINT) AS rows
FROM cells GROUP BY column_name, upper(rtrim(value, ' '))
