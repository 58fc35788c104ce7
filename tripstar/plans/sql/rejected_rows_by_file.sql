SELECT source_file, rule_set, original_rows, rejected_rows FROM (
SELECT source_file, 'strict' AS rule_set, COUNT(*) AS original_rows, COUNT(*) FILTER (WHERE NOT coalesce(trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime, false)) AS rejected_rows FROM trips GROUP BY source_file
UNION ALL SELECT source_file, 'basic', COUNT(*), COUNT(*) FILTER (WHERE NOT coalesce(trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan'), false)) FROM trips GROUP BY source_file
UNION ALL SELECT source_file, 'mart', COUNT(*), COUNT(*) FILTER (WHERE NOT coalesce(trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan'), false)) FROM trips GROUP BY source_file)
