-- over: silver_tickets
SELECT transaction_id, journey_status, reason_for_delay, refund_request FROM silver_tickets
