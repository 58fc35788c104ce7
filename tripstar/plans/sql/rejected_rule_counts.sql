SELECT rule, n_rows FROM (
SELECT 0 AS position, 'trip_distance' AS rule, COUNT(*) FILTER (WHERE NOT coalesce(trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan'), false)) AS n_rows FROM trips
UNION ALL SELECT 1 AS position, 'passenger_count' AS rule, COUNT(*) FILTER (WHERE NOT coalesce(passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan'), false)) AS n_rows FROM trips
UNION ALL SELECT 2 AS position, 'fare_amount' AS rule, COUNT(*) FILTER (WHERE NOT coalesce(fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan'), false)) AS n_rows FROM trips
UNION ALL SELECT 3 AS position, 'total_amount' AS rule, COUNT(*) FILTER (WHERE NOT coalesce(total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan'), false)) AS n_rows FROM trips
UNION ALL SELECT 4 AS position, 'pickup_present' AS rule, COUNT(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime IS NOT NULL, false)) AS n_rows FROM trips
UNION ALL SELECT 5 AS position, 'dropoff_present' AS rule, COUNT(*) FILTER (WHERE NOT coalesce(tpep_dropoff_datetime IS NOT NULL, false)) AS n_rows FROM trips
UNION ALL SELECT 6 AS position, 'dropoff_after_pickup' AS rule, COUNT(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime > tpep_pickup_datetime, false)) AS n_rows FROM trips
) ORDER BY position
