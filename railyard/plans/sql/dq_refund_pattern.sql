-- over: silver_tickets
SELECT min(journey_status) AS journey_status, min(refund_request) AS refund_request, CAST(count(*) AS BIGINT) AS rows
FROM silver_tickets WHERE upper(rtrim(journey_status, ' ')) IN ('ON TIME', 'DELAYED', 'CANCELLED')
GROUP BY upper(rtrim(journey_status, ' ')), upper(rtrim(refund_request, ' '))
