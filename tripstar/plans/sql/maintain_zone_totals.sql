-- Totals per pickup date and zone over the merged trips, computed in full.
WITH merged AS (
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID ORDER BY redelivered_at DESC NULLS LAST, source_row_id DESC NULLS LAST) AS rn FROM trip_redeliveries),
winners AS (SELECT * FROM ranked WHERE rn = 1)
SELECT source_row_id, source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, driver_id, CAST(NULL AS TIMESTAMP) AS redelivered_at FROM trips t WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.VendorID IS NOT DISTINCT FROM t.VendorID AND w.tpep_pickup_datetime IS NOT DISTINCT FROM t.tpep_pickup_datetime AND w.tpep_dropoff_datetime IS NOT DISTINCT FROM t.tpep_dropoff_datetime AND w.PULocationID IS NOT DISTINCT FROM t.PULocationID AND w.DOLocationID IS NOT DISTINCT FROM t.DOLocationID)
UNION ALL SELECT source_row_id, source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, driver_id, redelivered_at FROM winners
)
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS date, z.zone, count(*) AS total_trips,
  CAST(sum(CAST(t.total_amount AS DECIMAL(24,4))) AS DOUBLE) AS total_revenue
FROM (SELECT * FROM merged WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime) t LEFT JOIN taxi_zones z ON t.PULocationID = z.location_id
WHERE t.PULocationID IS NOT NULL
GROUP BY ALL
