WITH delivered AS (SELECT 'trips' AS source_table, *, CAST(NULL AS TIMESTAMP) AS redelivered_at FROM trips UNION ALL BY NAME SELECT 'trip_redeliveries' AS source_table, * FROM trip_redeliveries),
judged AS (SELECT *, coalesce(trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime, false) AS valid FROM delivered),
placed AS (SELECT *, row_number() OVER (PARTITION BY valid, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID ORDER BY redelivered_at DESC NULLS LAST, source_row_id DESC) AS place FROM judged)
SELECT source_table, source_file, count(*) AS delivered_rows, count(*) FILTER (NOT valid) AS rejected_rows, count(*) FILTER (valid AND place > 1) AS superseded_rows, count(*) FILTER (valid AND place = 1) AS loaded_rows,
  coalesce(CAST(sum(CAST(total_amount AS DECIMAL(24,4))) FILTER (valid AND place = 1) AS DOUBLE), 0) AS loaded_amount
FROM placed GROUP BY source_table, source_file
