-- over: enrich_tickets
WITH days AS (SELECT * FROM (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) t(day_name)),
     times AS (SELECT * FROM (VALUES ('Morning'), ('Afternoon'), ('Evening'), ('Night')) t(time_of_day)),
     counts AS (SELECT day_name, time_of_day, count(transaction_id) AS n FROM enrich_tickets
                WHERE journey_status IS DISTINCT FROM 'On Time' GROUP BY 1, 2)
SELECT d.day_name, t.time_of_day, CAST(c.n AS BIGINT) AS tickets
FROM days d CROSS JOIN times t LEFT JOIN counts c ON c.day_name = d.day_name AND c.time_of_day = t.time_of_day
