-- over: silver_tickets
SELECT transaction_id FROM silver_tickets
WHERE coalesce(transaction_id <> trim(transaction_id, ' '), false) OR coalesce(purchase_type <> trim(purchase_type, ' '), false)
   OR coalesce(payment_method <> trim(payment_method, ' '), false) OR coalesce(railcard <> trim(railcard, ' '), false)
   OR coalesce(ticket_class <> trim(ticket_class, ' '), false) OR coalesce(ticket_type <> trim(ticket_type, ' '), false)
   OR coalesce(departure_station <> trim(departure_station, ' '), false)
   OR coalesce(arrival_destination <> trim(arrival_destination, ' '), false)
   OR coalesce(journey_status <> trim(journey_status, ' '), false)
