WITH valid AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime AND driver_id IS NOT NULL),
different AS (SELECT DISTINCT driver_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM valid)
SELECT a.source_row_id, a.driver_id, a.tpep_pickup_datetime AS pickup_time, a.tpep_dropoff_datetime AS dropoff_time, count(*) AS overlapping_trips
FROM valid a JOIN different b ON a.driver_id = b.driver_id AND a.tpep_pickup_datetime < b.tpep_dropoff_datetime AND b.tpep_pickup_datetime < a.tpep_dropoff_datetime
WHERE (a.VendorID, a.tpep_pickup_datetime, a.tpep_dropoff_datetime, a.PULocationID, a.DOLocationID) IS DISTINCT FROM (b.VendorID, b.tpep_pickup_datetime, b.tpep_dropoff_datetime, b.PULocationID, b.DOLocationID)
GROUP BY ALL
