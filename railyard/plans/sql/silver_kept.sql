SELECT b.*, o.code AS origin_code, d.code AS destination_code,
       (b.arrival_time // 60) - (b.departure_time // 60) AS m_sched,
       (b.actual_arrival_time // 60) - (b.arrival_time // 60) AS m_late,
       (b.actual_arrival_time // 60) - (b.departure_time // 60) AS m_actual,
       upper(trim(b.journey_status, ' ')) AS u_status,
       replace(upper(trim(b.refund_request, ' ')), chr(13), '') AS u_refund
FROM bronze_tickets b
LEFT JOIN station_lookup o ON upper(rtrim(b.departure_station, ' ')) = upper(rtrim(o.station_name, ' '))
LEFT JOIN station_lookup d ON upper(rtrim(b.arrival_destination, ' ')) = upper(rtrim(d.station_name, ' '))
WHERE trim(b.transaction_id, ' ') <> '' AND b.departure_station IS NOT NULL AND b.arrival_destination IS NOT NULL
  AND upper(rtrim(b.departure_station, ' ')) <> upper(rtrim(b.arrival_destination, ' '))
