WITH keys AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM trip_redeliveries),
newest AS (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID ORDER BY redelivered_at DESC NULLS LAST, source_row_id DESC NULLS LAST) AS place FROM trip_redeliveries),
merged AS (SELECT tpep_pickup_datetime, trip_distance, passenger_count, fare_amount FROM trips t WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.VendorID IS NOT DISTINCT FROM t.VendorID AND k.tpep_pickup_datetime IS NOT DISTINCT FROM t.tpep_pickup_datetime AND k.tpep_dropoff_datetime IS NOT DISTINCT FROM t.tpep_dropoff_datetime AND k.PULocationID IS NOT DISTINCT FROM t.PULocationID AND k.DOLocationID IS NOT DISTINCT FROM t.DOLocationID)
  UNION ALL SELECT tpep_pickup_datetime, trip_distance, passenger_count, fare_amount FROM newest WHERE place = 1),
before AS (SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day, COUNT(*) AS n, CAST(SUM(CAST(trip_distance AS DECIMAL(24,4))) AS DOUBLE) / COUNT(trip_distance) AS trip_distance, CAST(SUM(CAST(fare_amount AS DECIMAL(24,4))) AS DOUBLE) / COUNT(fare_amount) AS fare_amount FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY 1),
after AS (SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day, COUNT(*) AS n, CAST(SUM(CAST(trip_distance AS DECIMAL(24,4))) AS DOUBLE) / COUNT(trip_distance) AS trip_distance, CAST(SUM(CAST(fare_amount AS DECIMAL(24,4))) AS DOUBLE) / COUNT(fare_amount) AS fare_amount FROM merged WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY 1),
days AS (SELECT DISTINCT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day FROM trip_redeliveries)
SELECT days.day AS trip_date, coalesce(b.n, 0) AS old_total_trips, coalesce(a.n, 0) AS new_total_trips, b.trip_distance AS old_avg_trip_distance, a.trip_distance AS new_avg_trip_distance, b.fare_amount AS old_avg_fare_amount, a.fare_amount AS new_avg_fare_amount
FROM days LEFT JOIN before b ON b.day IS NOT DISTINCT FROM days.day LEFT JOIN after a ON a.day IS NOT DISTINCT FROM days.day
