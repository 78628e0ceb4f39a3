SELECT transaction_id, date_of_purchase, time_of_purchase, purchase_type, payment_method, railcard,
       ticket_class, ticket_type, price,
       CASE WHEN departure_station = 'Edinburgh' THEN 'Edinburgh Waverley' ELSE departure_station END AS departure_station,
       CASE WHEN arrival_destination = 'Edinburgh' THEN 'Edinburgh Waverley' ELSE arrival_destination END AS arrival_destination,
       date_of_journey, departure_time, arrival_time, actual_arrival_time, journey_status,
       CASE WHEN journey_status = 'On Time' THEN 'No Delay' ELSE reason_for_delay END AS reason_for_delay,
       CASE WHEN journey_status = 'On Time' THEN 'No' ELSE refund_request END AS refund_request,
       (CASE WHEN departure_station = 'Edinburgh' THEN 'Edinburgh Waverley' ELSE departure_station END) || ' to ' ||
       (CASE WHEN arrival_destination = 'Edinburgh' THEN 'Edinburgh Waverley' ELSE arrival_destination END) AS route_name
FROM (
  SELECT * REPLACE (
           CASE WHEN actual_arrival_time <= arrival_time AND journey_status IS DISTINCT FROM 'Cancelled'
                THEN 'On Time' ELSE journey_status END AS journey_status)
  FROM (
    SELECT transaction_id,
           CASE WHEN regexp_full_match(date_of_purchase, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_purchase AS DATE) END AS date_of_purchase,
           time_of_purchase, purchase_type, payment_method,
           CASE WHEN railcard IS NULL OR railcard IN ('None', 'nan') THEN 'No Railcard' ELSE railcard END AS railcard,
           ticket_class,
           CASE ticket_type WHEN 'Advance' THEN 'Pre-Booked' WHEN 'Anytime' THEN 'Instant-Booked' ELSE ticket_type END AS ticket_type,
           TRY_CAST(price AS DECIMAL(10, 2)) AS price,
           departure_station, arrival_destination,
           CASE WHEN regexp_full_match(date_of_journey, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_journey AS DATE) END AS date_of_journey,
           CASE WHEN regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN CAST(substr(departure_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(departure_time, 4, 2) AS INTEGER) * 60 + CAST(substr(departure_time, 7, 2) AS INTEGER) END AS departure_time,
           CASE WHEN regexp_full_match(arrival_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN CAST(substr(arrival_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(arrival_time, 4, 2) AS INTEGER) * 60 + CAST(substr(arrival_time, 7, 2) AS INTEGER) END AS arrival_time,
           COALESCE(CASE WHEN regexp_full_match(actual_arrival_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN CAST(substr(actual_arrival_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(actual_arrival_time, 4, 2) AS INTEGER) * 60 + CAST(substr(actual_arrival_time, 7, 2) AS INTEGER) END, 0) AS actual_arrival_time,
           journey_status,
           CASE WHEN reason_for_delay IS NULL THEN (CASE WHEN journey_status = 'On Time' THEN 'No Delay' ELSE 'Unknown' END)
                WHEN reason_for_delay = 'Staffing' THEN 'Staff Shortage'
                WHEN reason_for_delay = 'Weather Conditions' THEN 'Weather'
                WHEN reason_for_delay = 'Signal failure' THEN 'Signal Failure'
                WHEN reason_for_delay = 'nan' THEN 'No Delay'
                ELSE reason_for_delay END AS reason_for_delay,
           refund_request
    FROM (
      SELECT trim(CASE WHEN transaction_id IN {TOKENS} THEN NULL ELSE transaction_id END, {WS}) AS transaction_id,
             trim(CASE WHEN date_of_purchase IN {TOKENS} THEN NULL ELSE date_of_purchase END, {WS}) AS date_of_purchase,
             trim(CASE WHEN time_of_purchase IN {TOKENS} THEN NULL ELSE time_of_purchase END, {WS}) AS time_of_purchase,
             trim(CASE WHEN purchase_type IN {TOKENS} THEN NULL ELSE purchase_type END, {WS}) AS purchase_type,
             trim(CASE WHEN payment_method IN {TOKENS} THEN NULL ELSE payment_method END, {WS}) AS payment_method,
             trim(CASE WHEN railcard IN {TOKENS} THEN NULL ELSE railcard END, {WS}) AS railcard,
             trim(CASE WHEN ticket_class IN {TOKENS} THEN NULL ELSE ticket_class END, {WS}) AS ticket_class,
             trim(CASE WHEN ticket_type IN {TOKENS} THEN NULL ELSE ticket_type END, {WS}) AS ticket_type,
             trim(CASE WHEN price IN {TOKENS} THEN NULL ELSE price END, {WS}) AS price,
             trim(CASE WHEN departure_station IN {TOKENS} THEN NULL ELSE departure_station END, {WS}) AS departure_station,
             trim(CASE WHEN arrival_destination IN {TOKENS} THEN NULL ELSE arrival_destination END, {WS}) AS arrival_destination,
             trim(CASE WHEN date_of_journey IN {TOKENS} THEN NULL ELSE date_of_journey END, {WS}) AS date_of_journey,
             trim(CASE WHEN departure_time IN {TOKENS} THEN NULL ELSE departure_time END, {WS}) AS departure_time,
             trim(CASE WHEN arrival_time IN {TOKENS} THEN NULL ELSE arrival_time END, {WS}) AS arrival_time,
             trim(CASE WHEN actual_arrival_time IN {TOKENS} THEN NULL ELSE actual_arrival_time END, {WS}) AS actual_arrival_time,
             trim(CASE WHEN journey_status IN {TOKENS} THEN NULL ELSE journey_status END, {WS}) AS journey_status,
             trim(CASE WHEN reason_for_delay IN {TOKENS} THEN NULL ELSE reason_for_delay END, {WS}) AS reason_for_delay,
             trim(CASE WHEN refund_request IN {TOKENS} THEN NULL ELSE refund_request END, {WS}) AS refund_request
      FROM ticket_sales
    ) AS stripped
  ) AS typed
  WHERE price >= 0 AND date_of_journey >= date_of_purchase
) AS repaired
