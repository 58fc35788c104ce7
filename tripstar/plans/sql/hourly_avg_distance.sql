WITH clean AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, CAST(SUM(CAST(trip_distance AS DECIMAL(24,4))) AS DOUBLE) / COUNT(trip_distance) AS avg_dist FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST
