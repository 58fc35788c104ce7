WITH clean AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date, COUNT(*) AS total_trips, CAST(SUM(CAST(trip_distance AS DECIMAL(24,4))) AS DOUBLE) / COUNT(trip_distance) AS avg_trip_distance, CAST(SUM(CAST(fare_amount AS DECIMAL(24,4))) AS DOUBLE) / COUNT(fare_amount) AS avg_fare_amount FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST
