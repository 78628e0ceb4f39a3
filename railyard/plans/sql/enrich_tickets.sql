SELECT transaction_id, date_of_purchase, time_of_purchase, purchase_type, payment_method, railcard, ticket_class,
       ticket_type, price, departure_station, arrival_destination, date_of_journey, departure_time, arrival_time,
       actual_arrival_time, journey_status, reason_for_delay, refund_request, route_name, time_of_day, is_weekend,
       day_type, day_name, delay_minutes, delay_severity, peak_hour_flag, revenue_at_risk, revenue_tier,
       compensation_factor, net_revenue, loss_amount, journey_performance, is_on_time_flag, is_delayed_flag,
       is_cancelled_flag, lead_time_days
FROM (
SELECT *,
       CASE WHEN journey_status = 'Cancelled' OR delay_minutes > 30 THEN 'Poor'
            WHEN journey_status = 'Delayed' THEN 'Average' ELSE 'Good' END AS journey_performance,
       CAST(journey_status IS NOT DISTINCT FROM 'On Time' AS INTEGER) AS is_on_time_flag,
       CAST(journey_status IS NOT DISTINCT FROM 'Delayed' AS INTEGER) AS is_delayed_flag,
       CAST(journey_status IS NOT DISTINCT FROM 'Cancelled' AS INTEGER) AS is_cancelled_flag,
       CAST(date_of_journey - date_of_purchase AS INTEGER) AS lead_time_days
FROM (
  SELECT *,
         CAST(price * (1 - compensation_factor) AS DECIMAL(14, 4)) AS net_revenue,
         CAST(price - CAST(price * (1 - compensation_factor) AS DECIMAL(14, 4)) AS DECIMAL(14, 4)) AS loss_amount
  FROM (
    SELECT *,
           CASE WHEN journey_status IS DISTINCT FROM 'Delayed' THEN 'On Schedule'
                WHEN delay_minutes <= 15 THEN 'Almost On Time'
                WHEN delay_minutes <= 30 THEN 'Delayed'
                WHEN delay_minutes <= 60 THEN 'Heavily Delayed'
                ELSE 'Critical Delay' END AS delay_severity,
           CASE WHEN isodow(date_of_journey) <= 5
                 AND (departure_time // 3600 BETWEEN 6 AND 8 OR departure_time // 3600 BETWEEN 16 AND 18)
                THEN 'Peak' ELSE 'Off-Peak' END AS peak_hour_flag,
           CAST(CASE WHEN refund_request = 'Yes' THEN price ELSE 0 END AS DECIMAL(10, 2)) AS revenue_at_risk,
           CASE WHEN price < 20 THEN 'Budget' WHEN price < 50 THEN 'Standard' WHEN price < 100 THEN 'Premium'
                ELSE 'Luxury' END AS revenue_tier,
           CAST(CASE WHEN delay_minutes >= 60 THEN 1 WHEN delay_minutes >= 30 THEN 0.5 WHEN delay_minutes >= 15 THEN 0.25
                     ELSE 0 END AS DECIMAL(3, 2)) AS compensation_factor
    FROM (
      SELECT *,
             CASE WHEN departure_time // 3600 BETWEEN 6 AND 11 THEN 'Morning'
                  WHEN departure_time // 3600 BETWEEN 12 AND 16 THEN 'Afternoon'
                  WHEN departure_time // 3600 BETWEEN 17 AND 21 THEN 'Evening'
                  ELSE 'Night' END AS time_of_day,
             CASE WHEN isodow(date_of_journey) >= 6 THEN 1 ELSE 0 END AS is_weekend,
             CASE WHEN isodow(date_of_journey) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
             dayname(date_of_journey) AS day_name,
             CASE WHEN journey_status = 'Delayed' AND arrival_time IS NOT NULL
                  THEN CASE WHEN (actual_arrival_time - arrival_time) / 60.0 > 0 THEN (actual_arrival_time - arrival_time) / 60.0 ELSE 0.0 END
                  ELSE 0.0 END AS delay_minutes
      FROM analysis_clean
    ) AS f1
  ) AS f2
) AS f3

) AS enriched