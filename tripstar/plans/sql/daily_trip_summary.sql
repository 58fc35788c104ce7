WITH mart AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan')),
features AS (SELECT source_row_id, VendorID AS vendor_id, CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile, coalesce(passenger_count, 0.0) AS passenger_count_clean, row_number() OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime ASC NULLS LAST, tpep_dropoff_datetime ASC NULLS LAST, VendorID ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST, payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST, driver_id ASC NULLS LAST, source_row_id ASC NULLS LAST) AS rn, dense_rank() OVER (PARTITION BY CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) ORDER BY fare_amount DESC NULLS FIRST) AS fare_rank, lag(fare_amount) OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime ASC NULLS LAST, tpep_dropoff_datetime ASC NULLS LAST, VendorID ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST, payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST, driver_id ASC NULLS LAST, source_row_id ASC NULLS LAST) AS prev_fare_amount, fare_amount, trip_distance, tip_amount FROM mart)
SELECT trip_date, COUNT(*) AS total_trips, CAST(SUM(CAST(trip_distance AS DECIMAL(24,4))) AS DOUBLE) AS total_distance, CAST(SUM(CAST(trip_distance AS DECIMAL(24,4))) AS DOUBLE) / COUNT(trip_distance) AS avg_trip_distance, CAST(SUM(CAST(fare_amount AS DECIMAL(24,4))) AS DOUBLE) / COUNT(fare_amount) AS avg_fare_amount, CAST(SUM(CAST(fare_amount AS DECIMAL(24,4))) AS DOUBLE) AS total_fare, CAST(SUM(CAST(tip_amount AS DECIMAL(24,4))) AS DOUBLE) / COUNT(tip_amount) AS avg_tip, max(fare_amount) AS max_fare, min(fare_amount) AS min_fare, COUNT(DISTINCT vendor_id) AS unique_vendors, max(prev_fare_amount) AS last_fare_amount FROM features GROUP BY trip_date ORDER BY trip_date NULLS LAST
