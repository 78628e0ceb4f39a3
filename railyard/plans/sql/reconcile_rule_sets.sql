-- over: silver_tickets, enrich_tickets
WITH w AS (SELECT transaction_id AS id,
                  strftime(date_of_purchase, '%Y-%m-%d') AS c1,
                  CASE WHEN time_of_purchase IS NOT NULL THEN printf('%02d:%02d:%02d', time_of_purchase // 3600, (time_of_purchase % 3600) // 60, time_of_purchase % 60) END AS c2,
                  purchase_type AS c3, payment_method AS c4, railcard AS c5, ticket_class AS c6, ticket_type AS c7,
                  CAST(price AS VARCHAR) AS c8, departure_station AS c9, arrival_destination AS c10,
                  strftime(date_of_journey, '%Y-%m-%d') AS c11,
                  CASE WHEN departure_time IS NOT NULL THEN printf('%02d:%02d:%02d', departure_time // 3600, (departure_time % 3600) // 60, departure_time % 60) END AS c12,
                  CASE WHEN arrival_time IS NOT NULL THEN printf('%02d:%02d:%02d', arrival_time // 3600, (arrival_time % 3600) // 60, arrival_time % 60) END AS c13,
                  CASE WHEN actual_arrival_time IS NOT NULL THEN printf('%02d:%02d:%02d', actual_arrival_time // 3600, (actual_arrival_time % 3600) // 60, actual_arrival_time % 60) END AS c14,
                  journey_status AS c15, reason_for_delay AS c16, refund_request AS c17
           FROM silver_tickets WHERE transaction_id IN
                (SELECT transaction_id FROM silver_tickets WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)),
     a AS (SELECT transaction_id AS id,
                  strftime(date_of_purchase, '%Y-%m-%d') AS c1, time_of_purchase AS c2,
                  purchase_type AS c3, payment_method AS c4, railcard AS c5, ticket_class AS c6, ticket_type AS c7,
                  CAST(price AS VARCHAR) AS c8, departure_station AS c9, arrival_destination AS c10,
                  strftime(date_of_journey, '%Y-%m-%d') AS c11,
                  CASE WHEN departure_time IS NOT NULL THEN printf('%02d:%02d:%02d', departure_time // 3600, (departure_time % 3600) // 60, departure_time % 60) END AS c12,
                  CASE WHEN arrival_time IS NOT NULL THEN printf('%02d:%02d:%02d', arrival_time // 3600, (arrival_time % 3600) // 60, arrival_time % 60) END AS c13,
                  CASE WHEN actual_arrival_time IS NOT NULL THEN printf('%02d:%02d:%02d', actual_arrival_time // 3600, (actual_arrival_time % 3600) // 60, actual_arrival_time % 60) END AS c14,
                  journey_status AS c15, reason_for_delay AS c16, refund_request AS c17
           FROM enrich_tickets WHERE transaction_id IN
                (SELECT transaction_id FROM enrich_tickets WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)),
     j AS (SELECT w.id AS wid, a.id AS aid,
                  w.c1 IS DISTINCT FROM a.c1 AS d1, w.c2 IS DISTINCT FROM a.c2 AS d2, w.c3 IS DISTINCT FROM a.c3 AS d3,
                  w.c4 IS DISTINCT FROM a.c4 AS d4, w.c5 IS DISTINCT FROM a.c5 AS d5, w.c6 IS DISTINCT FROM a.c6 AS d6,
                  w.c7 IS DISTINCT FROM a.c7 AS d7, w.c8 IS DISTINCT FROM a.c8 AS d8, w.c9 IS DISTINCT FROM a.c9 AS d9,
                  w.c10 IS DISTINCT FROM a.c10 AS d10, w.c11 IS DISTINCT FROM a.c11 AS d11, w.c12 IS DISTINCT FROM a.c12 AS d12,
                  w.c13 IS DISTINCT FROM a.c13 AS d13, w.c14 IS DISTINCT FROM a.c14 AS d14, w.c15 IS DISTINCT FROM a.c15 AS d15,
                  w.c16 IS DISTINCT FROM a.c16 AS d16, w.c17 IS DISTINCT FROM a.c17 AS d17
           FROM w FULL OUTER JOIN a ON w.id = a.id)
SELECT measure, column_name, CAST(ids AS BIGINT) AS ids FROM (
  SELECT 'only_warehouse' AS measure, CAST(NULL AS VARCHAR) AS column_name, count_if(aid IS NULL) AS ids, 0 AS o FROM j
  UNION ALL SELECT 'only_analysis', NULL, count_if(wid IS NULL), 1 FROM j
  UNION ALL SELECT 'differs', 'date_of_purchase', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d1), 2 FROM j
  UNION ALL SELECT 'differs', 'time_of_purchase', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d2), 3 FROM j
  UNION ALL SELECT 'differs', 'purchase_type', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d3), 4 FROM j
  UNION ALL SELECT 'differs', 'payment_method', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d4), 5 FROM j
  UNION ALL SELECT 'differs', 'railcard', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d5), 6 FROM j
  UNION ALL SELECT 'differs', 'ticket_class', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d6), 7 FROM j
  UNION ALL SELECT 'differs', 'ticket_type', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d7), 8 FROM j
  UNION ALL SELECT 'differs', 'price', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d8), 9 FROM j
  UNION ALL SELECT 'differs', 'departure_station', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d9), 10 FROM j
  UNION ALL SELECT 'differs', 'arrival_destination', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d10), 11 FROM j
  UNION ALL SELECT 'differs', 'date_of_journey', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d11), 12 FROM j
  UNION ALL SELECT 'differs', 'departure_time', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d12), 13 FROM j
  UNION ALL SELECT 'differs', 'arrival_time', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d13), 14 FROM j
  UNION ALL SELECT 'differs', 'actual_arrival_time', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d14), 15 FROM j
  UNION ALL SELECT 'differs', 'journey_status', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d15), 16 FROM j
  UNION ALL SELECT 'differs', 'reason_for_delay', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d16), 17 FROM j
  UNION ALL SELECT 'differs', 'refund_request', count_if(wid IS NOT NULL AND aid IS NOT NULL AND d17), 18 FROM j
) ORDER BY o
