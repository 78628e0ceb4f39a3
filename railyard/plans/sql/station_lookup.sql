SELECT replace(code, '"', '') AS code,
       CASE upper(rtrim(replace(station_name, '"', ''), ' '))
            WHEN 'EDINBURGH' THEN 'Edinburgh Waverley'
            WHEN 'SWINDON (WILTS)' THEN 'Swindon'
            WHEN 'LONDON ST PANCRAS INTERNATIONAL' THEN 'London St Pancras'
            WHEN 'WARRINGTON CENTRAL' THEN 'Warrington'
            WHEN 'DIDCOT PARKWAY' THEN 'Didcot'
            WHEN 'WAKEFIELD WESTGATE' THEN 'Wakefield'
            ELSE replace(station_name, '"', '') END AS station_name
FROM station_codes
