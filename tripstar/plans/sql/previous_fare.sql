WITH mart AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT source_row_id, VendorID AS vendor_id, lag(fare_amount) OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime ASC NULLS LAST, tpep_dropoff_datetime ASC NULLS LAST, VendorID ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST, payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST, driver_id ASC NULLS LAST, source_row_id ASC NULLS LAST) AS prev_fare_amount FROM mart
