SELECT rule_set, original_rows, cleaned_rows FROM (
SELECT 'strict' AS rule_set, COUNT(*) AS original_rows, COUNT(*) FILTER (WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime) AS cleaned_rows FROM trips
UNION ALL SELECT 'basic', COUNT(*), COUNT(*) FILTER (WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan')) FROM trips
UNION ALL SELECT 'mart', COUNT(*), COUNT(*) FILTER (WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan')) FROM trips)
