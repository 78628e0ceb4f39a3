-- over: silver_tickets
WITH dup AS (SELECT count(*) AS n FROM (SELECT 1 FROM silver_tickets GROUP BY upper(rtrim(transaction_id, ' '))
                                        HAVING count(*) > 1 OR upper(rtrim(min(transaction_id), ' ')) IS NULL)),
     s AS (SELECT *, upper(rtrim(journey_status, ' ')) AS st,
                  (reason_for_delay IS NULL OR trim(reason_for_delay, ' ') = '') AS blank FROM silver_tickets),
     c AS (SELECT
       count_if(coalesce(transaction_id <> trim(transaction_id, ' '), false) OR coalesce(purchase_type <> trim(purchase_type, ' '), false)
                OR coalesce(payment_method <> trim(payment_method, ' '), false) OR coalesce(railcard <> trim(railcard, ' '), false)
                OR coalesce(ticket_class <> trim(ticket_class, ' '), false) OR coalesce(ticket_type <> trim(ticket_type, ' '), false)
                OR coalesce(departure_station <> trim(departure_station, ' '), false)
                OR coalesce(arrival_destination <> trim(arrival_destination, ' '), false)
                OR coalesce(journey_status <> trim(journey_status, ' '), false)) AS untrimmed,
       count_if(price IS NULL OR price <= 0) AS bad_price,
       count_if(date_of_purchase > date_of_journey) AS bought_after_journey,
       count_if(date_of_purchase = date_of_journey AND time_of_purchase >= departure_time) AS bought_after_departure,
       count_if(departure_time >= arrival_time AND st <> 'CANCELLED') AS overnight,
       count_if(st = 'DELAYED' AND blank) AS delayed_no_reason,
       count_if(st = 'ON TIME' AND NOT blank AND upper(rtrim(reason_for_delay, ' ')) <> 'NO DELAY') AS on_time_with_reason,
       count_if(st = 'CANCELLED' AND blank) AS cancelled_no_reason,
       count_if(st = 'CANCELLED' AND actual_arrival_time IS NOT NULL) AS cancelled_arrived,
       count_if(actual_arrival_time >= arrival_time AND st NOT IN ('ON TIME', 'DELAYED')) AS arrived_bad_status,
       count_if(upper(rtrim(departure_station, ' ')) = upper(rtrim(arrival_destination, ' '))) AS same_station,
       count_if(date_of_purchase IS NULL OR date_of_journey IS NULL OR departure_station IS NULL OR arrival_destination IS NULL
                OR journey_status IS NULL) AS null_critical,
       count_if(date_of_journey > {AS_OF} + INTERVAL 12 MONTH) AS far_future,
       count_if(departure_time IS NOT NULL AND arrival_time IS NOT NULL AND route_duration_minutes IS NULL) AS null_route_duration,
       count_if(route_duration_minutes < 0) AS negative_duration,
       count_if(route_duration_minutes > 720) AS long_duration,
       count_if(departure_time IS NOT NULL AND actual_arrival_time IS NOT NULL AND st <> 'CANCELLED' AND actual_duration_minutes IS NULL) AS null_actual_duration,
       count_if(st = 'CANCELLED' AND actual_duration_minutes IS NOT NULL) AS cancelled_duration,
       count_if(arrival_time IS NOT NULL AND actual_arrival_time IS NOT NULL AND st <> 'CANCELLED' AND delay_duration_minutes IS NULL) AS null_delay,
       count_if(st = 'DELAYED' AND (delay_duration_minutes IS NULL OR delay_duration_minutes <= 0)) AS delayed_without_delay,
       count_if(compensation_factor IS NOT NULL AND compensation_factor NOT IN (0, 0.25, 0.5, 1)) AS factor_domain,
       count_if(st = 'CANCELLED' AND compensation_factor IS NOT NULL AND compensation_factor <> 1) AS cancelled_factor,
       count_if(price_after_refund IS NULL) AS null_revenue,
       count_if(price_after_refund < 0) AS negative_revenue,
       count_if(abs(price_after_refund - price * (1 - compensation_factor)) > 0.01) AS revenue_mismatch,
       count_if(st = 'CANCELLED' AND upper(rtrim(refund_request, ' ')) = 'YES' AND price_after_refund <> 0) AS refunded_revenue
     FROM s),
     u AS (SELECT * FROM c UNPIVOT (flagged FOR check_name IN (untrimmed, bad_price, bought_after_journey, bought_after_departure,
             overnight, delayed_no_reason, on_time_with_reason, cancelled_no_reason, cancelled_arrived, arrived_bad_status,
             same_station, null_critical, far_future, null_route_duration, negative_duration, long_duration,
             null_actual_duration, cancelled_duration, null_delay, delayed_without_delay, factor_domain, cancelled_factor,
             null_revenue, negative_revenue, revenue_mismatch, refunded_revenue))
           UNION ALL SELECT 'duplicate_id', n FROM dup)
SELECT check_name, CAST(flagged AS BIGINT) AS flagged,
       CASE WHEN check_name IN ('overnight', 'negative_duration', 'long_duration', 'delayed_without_delay', 'refunded_revenue')
            THEN 'review' ELSE 'empty' END AS expect,
       check_name IN ('overnight', 'negative_duration', 'long_duration', 'delayed_without_delay', 'refunded_revenue') OR flagged = 0 AS passed
FROM u
