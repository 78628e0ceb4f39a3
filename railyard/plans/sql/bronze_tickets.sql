SELECT transaction_id, date_of_purchase, time_of_purchase, purchase_type, payment_method, railcard, ticket_class,
       ticket_type, price, departure_station, arrival_destination, date_of_journey, departure_time, arrival_time,
       actual_arrival_time, journey_status, reason_for_delay, refund_request
FROM (
  SELECT NULLIF(transaction_id, '') AS transaction_id,
         CASE WHEN regexp_full_match(t_dp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_dp AS DATE) END AS date_of_purchase,
         CASE WHEN regexp_full_match(t_tp, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(split_part(t_tp, ':', 1) AS INTEGER) * 3600 + CAST(split_part(t_tp, ':', 2) AS INTEGER) * 60 + coalesce(TRY_CAST(NULLIF(split_part(t_tp, ':', 3), '') AS INTEGER), 0) END AS time_of_purchase,
         NULLIF(purchase_type, '') AS purchase_type, NULLIF(payment_method, '') AS payment_method,
         NULLIF(railcard, '') AS railcard, NULLIF(ticket_class, '') AS ticket_class, NULLIF(ticket_type, '') AS ticket_type,
         CASE WHEN regexp_full_match(t_pr, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t_pr AS DECIMAL(10, 2)) END AS price,
         NULLIF(departure_station, '') AS departure_station, NULLIF(arrival_destination, '') AS arrival_destination,
         CASE WHEN regexp_full_match(t_dj, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_dj AS DATE) END AS date_of_journey,
         CASE WHEN regexp_full_match(t_dt, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(split_part(t_dt, ':', 1) AS INTEGER) * 3600 + CAST(split_part(t_dt, ':', 2) AS INTEGER) * 60 + coalesce(TRY_CAST(NULLIF(split_part(t_dt, ':', 3), '') AS INTEGER), 0) END AS departure_time,
         CASE WHEN regexp_full_match(t_at, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(split_part(t_at, ':', 1) AS INTEGER) * 3600 + CAST(split_part(t_at, ':', 2) AS INTEGER) * 60 + coalesce(TRY_CAST(NULLIF(split_part(t_at, ':', 3), '') AS INTEGER), 0) END AS arrival_time,
         CASE WHEN regexp_full_match(t_aa, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(split_part(t_aa, ':', 1) AS INTEGER) * 3600 + CAST(split_part(t_aa, ':', 2) AS INTEGER) * 60 + coalesce(TRY_CAST(NULLIF(split_part(t_aa, ':', 3), '') AS INTEGER), 0) END AS actual_arrival_time,
         NULLIF(journey_status, '') AS journey_status, NULLIF(reason_for_delay, '') AS reason_for_delay,
         NULLIF(refund_request, '') AS refund_request,
         t_dp, t_tp, t_pr, t_dj, t_dt, t_at, t_aa
  FROM (
    SELECT *,
           NULLIF(trim(date_of_purchase, ' '), '') AS t_dp, NULLIF(trim(time_of_purchase, ' '), '') AS t_tp,
           NULLIF(trim(price, ' '), '') AS t_pr, NULLIF(trim(date_of_journey, ' '), '') AS t_dj,
           NULLIF(trim(departure_time, ' '), '') AS t_dt, NULLIF(trim(arrival_time, ' '), '') AS t_at,
           NULLIF(trim(actual_arrival_time, ' '), '') AS t_aa
    FROM ticket_sales
  ) AS texts
) AS typed
WHERE NOT coalesce((t_dp IS NOT NULL AND date_of_purchase IS NULL) OR (t_tp IS NOT NULL AND time_of_purchase IS NULL)
               OR (t_pr IS NOT NULL AND price IS NULL) OR (t_dj IS NOT NULL AND date_of_journey IS NULL)
               OR (t_dt IS NOT NULL AND departure_time IS NULL) OR (t_at IS NOT NULL AND arrival_time IS NULL)
               OR (t_aa IS NOT NULL AND actual_arrival_time IS NULL), false)
