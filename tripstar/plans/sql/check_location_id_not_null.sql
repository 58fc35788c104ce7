WITH stg AS (SELECT source_row_id, PULocationID AS pickup_loc_id, DOLocationID AS dropoff_loc_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount, driver_id FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
ids AS (SELECT pickup_loc_id AS location_id FROM stg UNION SELECT dropoff_loc_id FROM stg),
dim_locations AS (SELECT i.location_id, z.borough, z.zone, z.service_zone FROM ids i LEFT JOIN taxi_zones z ON i.location_id = z.location_id)
SELECT * FROM dim_locations WHERE location_id IS NULL
