-- over: silver_tickets
SELECT min(departure_station) AS departure_station, min(arrival_destination) AS arrival_destination,
       date_of_journey, departure_time, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(DISTINCT upper(rtrim(journey_status, ' '))) AS BIGINT) AS statuses,
       CAST(count(DISTINCT actual_arrival_time) AS BIGINT) AS arrival_times,
       CAST(count(DISTINCT upper(rtrim(reason_for_delay, ' '))) AS BIGINT) AS reasons
FROM silver_tickets
GROUP BY upper(rtrim(departure_station, ' ')), upper(rtrim(arrival_destination, ' ')), date_of_journey, departure_time
HAVING count(DISTINCT upper(rtrim(journey_status, ' '))) > 1 OR count(DISTINCT actual_arrival_time) > 1
    OR count(DISTINCT upper(rtrim(reason_for_delay, ' '))) > 1
