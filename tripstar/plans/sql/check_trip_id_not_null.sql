WITH stg AS (SELECT source_row_id, PULocationID AS pickup_loc_id, DOLocationID AS dropoff_loc_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount, driver_id FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
fact AS (SELECT row_number() OVER (ORDER BY pickup_time ASC NULLS LAST, dropoff_time ASC NULLS LAST, pickup_loc_id ASC NULLS LAST, dropoff_loc_id ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, fare_amount ASC NULLS LAST, total_amount ASC NULLS LAST) AS trip_id, pickup_loc_id, dropoff_loc_id, pickup_time AS pickup_time_id, dropoff_time AS dropoff_time_id, passenger_count, trip_distance, fare_amount, total_amount FROM stg)
SELECT * FROM fact WHERE trip_id IS NULL
