WITH clean AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan')),
counts AS (SELECT PULocationID AS zone_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, COUNT(*) AS trip_count FROM clean GROUP BY 1, 2)
SELECT * FROM counts
