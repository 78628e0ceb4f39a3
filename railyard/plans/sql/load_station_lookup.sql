-- over: station_lookup
SELECT * FROM station_lookup
