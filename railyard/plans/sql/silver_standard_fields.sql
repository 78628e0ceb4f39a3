-- over: silver_tickets
SELECT transaction_id, date_of_purchase, time_of_purchase, purchase_type, payment_method, railcard, ticket_class,
       ticket_type, price, departure_station, arrival_destination, date_of_journey, departure_time, arrival_time,
       actual_arrival_time
FROM silver_tickets
