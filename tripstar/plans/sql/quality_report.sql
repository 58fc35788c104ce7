WITH clean AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan')),
stg AS (SELECT source_row_id, PULocationID AS pickup_loc_id, DOLocationID AS dropoff_loc_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount, driver_id FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
ids AS (SELECT pickup_loc_id AS location_id FROM stg UNION SELECT dropoff_loc_id FROM stg),
dim_locations AS (SELECT i.location_id, z.borough, z.zone, z.service_zone FROM ids i LEFT JOIN taxi_zones z ON i.location_id = z.location_id),
dim_time AS (SELECT time_id, CAST(time_id AS DATE) AS date, CAST(year(time_id) AS INTEGER) AS year, CAST(month(time_id) AS INTEGER) AS month, CAST(day(time_id) AS INTEGER) AS day, CAST(hour(time_id) AS INTEGER) AS hour, CAST(dayofweek(time_id) AS INTEGER) AS weekday FROM (SELECT pickup_time AS time_id FROM stg UNION SELECT dropoff_time FROM stg)),
fact AS (SELECT row_number() OVER (ORDER BY pickup_time ASC NULLS LAST, dropoff_time ASC NULLS LAST, pickup_loc_id ASC NULLS LAST, dropoff_loc_id ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, fare_amount ASC NULLS LAST, total_amount ASC NULLS LAST) AS trip_id, pickup_loc_id, dropoff_loc_id, pickup_time AS pickup_time_id, dropoff_time AS dropoff_time_id, passenger_count, trip_distance, fare_amount, total_amount FROM stg)
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
SELECT 'yellow_trips_clean' AS table_name, 'VendorID' AS column_name, 'not_null' AS check_name, COUNT(*) FILTER (WHERE VendorID IS NULL) AS failures FROM clean
UNION ALL SELECT 'yellow_trips_clean', 'VendorID', 'accepted_values', COUNT(DISTINCT VendorID) FILTER (WHERE VendorID NOT IN (1, 2)) FROM clean
UNION ALL SELECT 'yellow_trips_clean', 'tpep_pickup_datetime', 'not_null', COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM clean
UNION ALL SELECT 'stg_trips', 'pickup_loc_id', 'not_null', COUNT(*) FILTER (WHERE pickup_loc_id IS NULL) FROM stg
UNION ALL SELECT 'stg_trips', 'pickup_loc_id', 'relationships', COUNT(*) FROM stg s WHERE pickup_loc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.location_id = s.pickup_loc_id)
UNION ALL SELECT 'dim_locations', 'location_id', 'unique', COUNT(*) FROM (SELECT location_id FROM dim_locations WHERE location_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'dim_locations', 'location_id', 'not_null', COUNT(*) FILTER (WHERE location_id IS NULL) FROM dim_locations
UNION ALL SELECT 'dim_time', 'time_id', 'unique', COUNT(*) FROM (SELECT time_id FROM dim_time WHERE time_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'dim_time', 'time_id', 'not_null', COUNT(*) FILTER (WHERE time_id IS NULL) FROM dim_time
UNION ALL SELECT 'fact_trips', 'trip_id', 'not_null', COUNT(*) FILTER (WHERE trip_id IS NULL) FROM fact)
