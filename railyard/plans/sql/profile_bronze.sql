-- over: bronze_tickets
WITH c AS (SELECT count(*) AS n, count(transaction_id) AS c1, count(date_of_purchase) AS c2, count(time_of_purchase) AS c3,
                  count(purchase_type) AS c4, count(payment_method) AS c5, count(railcard) AS c6, count(ticket_class) AS c7,
                  count(ticket_type) AS c8, count(price) AS c9, count(departure_station) AS c10, count(arrival_destination) AS c11,
                  count(date_of_journey) AS c12, count(departure_time) AS c13, count(arrival_time) AS c14,
                  count(actual_arrival_time) AS c15, count(journey_status) AS c16, count(reason_for_delay) AS c17,
                  count(refund_request) AS c18 FROM bronze_tickets)
SELECT column_name, data_type, CAST(n AS BIGINT) AS rows, CAST(non_null AS BIGINT) AS non_null FROM c,
  (VALUES ('transaction_id', 'string', 1), ('date_of_purchase', 'date', 2), ('time_of_purchase', 'int', 3),
          ('purchase_type', 'string', 4), ('payment_method', 'string', 5), ('railcard', 'string', 6),
          ('ticket_class', 'string', 7), ('ticket_type', 'string', 8), ('price', 'decimal(10,2)', 9),
          ('departure_station', 'string', 10), ('arrival_destination', 'string', 11), ('date_of_journey', 'date', 12),
          ('departure_time', 'int', 13), ('arrival_time', 'int', 14), ('actual_arrival_time', 'int', 15),
          ('journey_status', 'string', 16), ('reason_for_delay', 'string', 17), ('refund_request', 'string', 18)) t(column_name, data_type, i),
  LATERAL (SELECT [c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18][i] AS non_null)
