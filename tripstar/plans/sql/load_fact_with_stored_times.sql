-- Valid rows of both tables with their times where the valid trips first loaded have them.
WITH loaded AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
times AS (SELECT tpep_pickup_datetime AS t FROM loaded UNION SELECT tpep_dropoff_datetime FROM loaded),
arrived AS (SELECT * FROM loaded UNION ALL SELECT * EXCLUDE (redelivered_at) FROM trip_redeliveries WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT source_row_id, PULocationID AS pickup_loc_id, DOLocationID AS dropoff_loc_id,
  CASE WHEN tpep_pickup_datetime IN (SELECT t FROM times) THEN tpep_pickup_datetime END AS pickup_time_id,
  CASE WHEN tpep_dropoff_datetime IN (SELECT t FROM times) THEN tpep_dropoff_datetime END AS dropoff_time_id,
  CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount
FROM arrived
