WITH stg AS (SELECT source_row_id, PULocationID AS pickup_loc_id, DOLocationID AS dropoff_loc_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount, driver_id FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT pz.zone AS pickup_zone, dz.zone AS dropoff_zone, COUNT(*) AS trip_count, CAST(SUM(CAST(s.total_amount AS DECIMAL(24,4))) AS DOUBLE) AS total_revenue
FROM stg s LEFT JOIN taxi_zones pz ON s.pickup_loc_id = pz.location_id LEFT JOIN taxi_zones dz ON s.dropoff_loc_id = dz.location_id
WHERE s.pickup_loc_id IS NOT NULL AND s.dropoff_loc_id IS NOT NULL GROUP BY 1, 2
