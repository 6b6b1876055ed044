WITH catalogue_lines AS (SELECT * FROM station_supplement_lines)
SELECT * FROM ${parsed_station_lines}
