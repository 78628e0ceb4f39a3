-- over: silver_tickets
WITH s AS (SELECT *, upper(rtrim(journey_status, ' ')) AS st FROM silver_tickets)
SELECT 'factor_domain' AS check_name, transaction_id FROM s
WHERE compensation_factor IS NOT NULL AND compensation_factor NOT IN (0, 0.25, 0.5, 1)
UNION ALL SELECT 'cancelled_factor', transaction_id FROM s WHERE st = 'CANCELLED' AND compensation_factor IS NOT NULL AND compensation_factor <> 1
UNION ALL SELECT 'null_revenue', transaction_id FROM s WHERE price_after_refund IS NULL
UNION ALL SELECT 'negative_revenue', transaction_id FROM s WHERE price_after_refund < 0
UNION ALL SELECT 'revenue_mismatch', transaction_id FROM s
          WHERE abs(price_after_refund - price * (1 - compensation_factor)) > 0.01
UNION ALL SELECT 'refunded_revenue', transaction_id FROM s
          WHERE st = 'CANCELLED' AND upper(rtrim(refund_request, ' ')) = 'YES' AND price_after_refund <> 0
