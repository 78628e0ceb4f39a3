-- over: enrich_tickets
SELECT CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(DISTINCT route_name) AS BIGINT) AS routes,
       CAST(count(DISTINCT departure_station) AS BIGINT) AS origins
FROM enrich_tickets
