WITH typed AS (SELECT CAST(CAST(nullif(PULocationID, '') AS DOUBLE) AS BIGINT) AS PULocationID, CAST(CAST(nullif(DOLocationID, '') AS DOUBLE) AS BIGINT) AS DOLocationID, CAST(nullif(tpep_pickup_datetime, '') AS TIMESTAMP) AS tpep_pickup_datetime, CAST(nullif(tpep_dropoff_datetime, '') AS TIMESTAMP) AS tpep_dropoff_datetime, CAST(nullif(passenger_count, '') AS DOUBLE) AS passenger_count, CAST(nullif(trip_distance, '') AS DOUBLE) AS trip_distance, CAST(nullif(fare_amount, '') AS DOUBLE) AS fare_amount, CAST(nullif(total_amount, '') AS DOUBLE) AS total_amount, CAST(CAST(nullif(driver_id, '') AS DOUBLE) AS BIGINT) AS driver_id FROM raw_trip_text)
SELECT PULocationID AS pickup_loc_id, DOLocationID AS dropoff_loc_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount, driver_id FROM typed WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
