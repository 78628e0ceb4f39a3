-- over: analysis_clean
WITH retired AS (SELECT * FROM (VALUES ('railcard', 'None'), ('railcard', 'nan'), ('ticket_type', 'Advance'),
                 ('ticket_type', 'Anytime'), ('reason_for_delay', 'Staffing'), ('reason_for_delay', 'Weather Conditions'),
                 ('reason_for_delay', 'Signal failure'), ('reason_for_delay', 'nan'), ('departure_station', 'Edinburgh'),
                 ('arrival_destination', 'Edinburgh')) t(column_name, legacy_label)),
     cells AS (SELECT 'railcard' AS column_name, railcard AS value FROM analysis_clean
               UNION ALL SELECT 'ticket_type', ticket_type FROM analysis_clean
               UNION ALL SELECT 'reason_for_delay', reason_for_delay FROM analysis_clean
               UNION ALL SELECT 'departure_station', departure_station FROM analysis_clean
               UNION ALL SELECT 'arrival_destination', arrival_destination FROM analysis_clean)
SELECT c.column_name, r.legacy_label, c.value, CAST(count(*) AS BIGINT) AS rows
FROM cells c JOIN retired r ON r.column_name = c.column_name AND lower(c.value) = lower(r.legacy_label)
GROUP BY 1, 2, 3
