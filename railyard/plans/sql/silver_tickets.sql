SELECT trim(transaction_id, ' ') AS transaction_id,
       CASE WHEN date_of_purchase > {AS_OF} OR date_of_purchase > date_of_journey THEN NULL ELSE date_of_purchase END AS date_of_purchase,
       CASE WHEN date_of_purchase = date_of_journey AND time_of_purchase >= departure_time THEN NULL ELSE time_of_purchase END AS time_of_purchase,
       CASE upper(trim(purchase_type, ' ')) WHEN 'ONLINE' THEN 'Online' WHEN 'STATION' THEN 'Station' ELSE trim(purchase_type, ' ') END AS purchase_type,
       CASE upper(trim(payment_method, ' ')) WHEN 'CONTACTLESS' THEN 'Contactless' WHEN 'CREDIT CARD' THEN 'Credit Card'
            WHEN 'DEBIT CARD' THEN 'Debit Card' ELSE trim(payment_method, ' ') END AS payment_method,
       CASE WHEN railcard IS NULL OR upper(trim(railcard, ' ')) = 'NONE' THEN 'No Railcard'
            WHEN upper(trim(railcard, ' ')) = 'ADULT' THEN 'Adult'
            WHEN upper(trim(railcard, ' ')) = 'SENIOR' THEN 'Senior'
            WHEN upper(trim(railcard, ' ')) = 'DISABLED' THEN 'Disabled'
            WHEN upper(trim(railcard, ' ')) IN ('', 'N/A') THEN 'None'
            ELSE trim(railcard, ' ') END AS railcard,
       CASE upper(trim(ticket_class, ' ')) WHEN 'STANDARD' THEN 'Standard' WHEN 'FIRST CLASS' THEN 'First Class' ELSE trim(ticket_class, ' ') END AS ticket_class,
       CASE upper(trim(ticket_type, ' ')) WHEN 'ADVANCE' THEN 'Pre-Booked' WHEN 'OFF-PEAK' THEN 'Off-Peak' WHEN 'ANYTIME' THEN 'Anytime'
            ELSE trim(ticket_type, ' ') END AS ticket_type,
       CAST(CASE WHEN price IS NULL OR price < 0 THEN 0 ELSE price END AS DECIMAL(10, 2)) AS price,
       CASE WHEN upper(trim(departure_station, ' ')) = 'EDINBURGH' THEN 'Edinburgh Waverley' ELSE trim(departure_station, ' ') END AS departure_station,
       CASE WHEN upper(trim(arrival_destination, ' ')) = 'EDINBURGH' THEN 'Edinburgh Waverley' ELSE trim(arrival_destination, ' ') END AS arrival_destination,
       CASE WHEN date_of_journey > {AS_OF} + INTERVAL 24 MONTH THEN NULL ELSE date_of_journey END AS date_of_journey,
       departure_time, arrival_time,
       CASE WHEN u_status = 'CANCELLED' THEN NULL ELSE actual_arrival_time END AS actual_arrival_time,
       CASE WHEN m_late = 0 THEN 'On Time' WHEN u_status = 'ON TIME' THEN 'On Time' WHEN u_status = 'DELAYED' THEN 'Delayed'
            WHEN u_status = 'CANCELLED' THEN 'Cancelled' ELSE trim(journey_status, ' ') END AS journey_status,
       CASE WHEN u_status = 'ON TIME' OR m_late = 0 THEN 'No Delay'
            WHEN u_status IN ('DELAYED', 'CANCELLED') AND (reason_for_delay IS NULL OR trim(reason_for_delay, ' ') = '') THEN 'Unknown'
            WHEN upper(trim(reason_for_delay, ' ')) = 'TRAFFIC' THEN 'Traffic'
            WHEN upper(trim(reason_for_delay, ' ')) IN ('TECHNICAL ISSUE', 'TECHNICAL', 'MECHANICAL FAILURE') THEN 'Technical Issue'
            WHEN upper(trim(reason_for_delay, ' ')) IN ('SIGNAL FAILURE', 'SIGNAL ISSUE') THEN 'Signal Failure'
            WHEN upper(trim(reason_for_delay, ' ')) IN ('STAFFING', 'STAFF SHORTAGE') THEN 'Staff Problem'
            WHEN upper(trim(reason_for_delay, ' ')) IN ('WEATHER', 'WEATHER CONDITIONS') THEN 'Weather'
            WHEN reason_for_delay IS NOT NULL AND trim(reason_for_delay, ' ') <> '' THEN trim(reason_for_delay, ' ')
            ELSE 'Unknown' END AS reason_for_delay,
       CASE WHEN upper(rtrim(journey_status, ' ')) = 'ON TIME' OR m_late = 0 THEN 'No'
            WHEN u_refund IN ('YES', 'Y') THEN 'Yes' ELSE 'No' END AS refund_request,
       'From ' || origin_code || ' To ' || destination_code AS route_name,
       CASE WHEN time_of_purchase BETWEEN 18000 AND 43199 THEN 'Morning' WHEN time_of_purchase BETWEEN 43200 AND 61199 THEN 'Afternoon'
            WHEN time_of_purchase BETWEEN 61200 AND 75599 THEN 'Evening' ELSE 'Night' END AS purchase_time_day_part,
       CASE WHEN departure_time BETWEEN 18000 AND 43199 THEN 'Morning' WHEN departure_time BETWEEN 43200 AND 61199 THEN 'Afternoon'
            WHEN departure_time BETWEEN 61200 AND 75599 THEN 'Evening' ELSE 'Night' END AS journey_time_day_part,
       CAST(CASE WHEN arrival_time > departure_time THEN m_sched ELSE m_sched + 1440 END AS INTEGER) AS route_duration_minutes,
       CAST(CASE WHEN journey_status IS NOT NULL AND u_status <> 'CANCELLED'
                 THEN CASE WHEN actual_arrival_time > departure_time THEN m_actual
                           WHEN actual_arrival_time < departure_time THEN m_sched + 1440 END END AS INTEGER) AS actual_duration_minutes,
       CAST(CASE WHEN journey_status IS NOT NULL AND u_status <> 'CANCELLED' THEN m_late END AS INTEGER) AS delay_duration_minutes,
       CASE WHEN CAST(m_late AS DOUBLE) / NULLIF(m_sched, 0) = 0 THEN 'On Schedule'
            WHEN CAST(m_late AS DOUBLE) / NULLIF(m_sched, 0) <= 0.5 THEN 'Almost On Time' ELSE 'Critical' END AS delay_status,
       CAST(CASE WHEN m_late < 15 THEN 0 WHEN m_late < 30 THEN 0.25 WHEN m_late < 60 THEN 0.5 ELSE 1 END AS DECIMAL(6, 3)) AS compensation_factor,
       CASE WHEN upper(rtrim(ticket_class, ' ')) = 'STANDARD' AND upper(rtrim(ticket_type, ' ')) = 'ADVANCE' THEN 'Budget'
            WHEN upper(rtrim(ticket_class, ' ')) = 'STANDARD' AND upper(rtrim(ticket_type, ' ')) = 'OFF-PEAK' THEN 'Standard'
            WHEN upper(rtrim(ticket_class, ' ')) = 'STANDARD' AND upper(rtrim(ticket_type, ' ')) = 'ANYTIME' THEN 'Premium'
            WHEN upper(rtrim(ticket_class, ' ')) = 'FIRST CLASS' AND upper(rtrim(ticket_type, ' ')) = 'ADVANCE' THEN 'Premium'
            WHEN upper(rtrim(ticket_class, ' ')) = 'FIRST CLASS' AND upper(rtrim(ticket_type, ' ')) IN ('OFF-PEAK', 'ANYTIME') THEN 'Luxury'
            END AS ticket_segment,
       CAST(round(CASE WHEN s < 0 THEN 0 ELSE s END, 3) AS DECIMAL(12, 3)) AS performance_score,
       CAST(CASE WHEN price IS NULL OR price < 0 OR (u_status = 'CANCELLED' AND u_refund IN ('YES', 'Y'))
                      OR arrival_time IS NULL OR actual_arrival_time IS NULL THEN 0
                 ELSE round(price * (1 - CASE WHEN m_late < 15 THEN 0 WHEN m_late < 30 THEN 0.25 WHEN m_late < 60 THEN 0.5 ELSE 1 END), 2)
            END AS DECIMAL(10, 2)) AS price_after_refund
FROM (
  SELECT *,
         100 - (CASE WHEN actual_arrival_time > arrival_time THEN m_late ELSE 0 END) * 100.0
               * (CASE WHEN departure_time BETWEEN 21600 AND 28800 OR departure_time BETWEEN 57600 AND 68400 THEN 1.5 ELSE 1.0 END)
               / NULLIF(m_sched, 0) AS s
  FROM silver_kept
) AS k
