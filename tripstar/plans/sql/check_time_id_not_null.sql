WITH stg AS (SELECT source_row_id, PULocationID AS pickup_loc_id, DOLocationID AS dropoff_loc_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount, driver_id FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
dim_time AS (SELECT time_id, CAST(time_id AS DATE) AS date, CAST(year(time_id) AS INTEGER) AS year, CAST(month(time_id) AS INTEGER) AS month, CAST(day(time_id) AS INTEGER) AS day, CAST(hour(time_id) AS INTEGER) AS hour, CAST(dayofweek(time_id) AS INTEGER) AS weekday FROM (SELECT pickup_time AS time_id FROM stg UNION SELECT dropoff_time FROM stg))
SELECT * FROM dim_time WHERE time_id IS NULL
