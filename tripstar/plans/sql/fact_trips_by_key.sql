WITH delivered AS (SELECT *, CAST(NULL AS TIMESTAMP) AS redelivered_at FROM trips UNION ALL BY NAME SELECT * FROM trip_redeliveries),
valid AS (SELECT * FROM delivered WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
ranked AS (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID ORDER BY redelivered_at DESC NULLS LAST, source_row_id DESC) AS place FROM valid)
SELECT source_row_id, VendorID AS vendor_id, PULocationID AS pickup_loc_id, DOLocationID AS dropoff_loc_id, tpep_pickup_datetime AS pickup_time_id, tpep_dropoff_datetime AS dropoff_time_id, CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount, redelivered_at
FROM ranked WHERE place = 1
