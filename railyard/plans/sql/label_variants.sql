-- over: analysis_clean
SELECT 'status_reason' AS kind, journey_status AS first_value, reason_for_delay AS second_value,
       CAST(NULL AS VARCHAR) AS third_value, CAST(count(*) AS BIGINT) AS rows
FROM analysis_clean GROUP BY journey_status, reason_for_delay
UNION ALL
SELECT 'edin_origin', departure_station, NULL, NULL, CAST(count(*) AS BIGINT)
FROM analysis_clean WHERE departure_station LIKE '%Edin%' GROUP BY departure_station
UNION ALL
SELECT 'route', route_name, departure_station, arrival_destination, CAST(count(*) AS BIGINT)
FROM analysis_clean GROUP BY route_name, departure_station, arrival_destination
