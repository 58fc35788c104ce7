WITH clean AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan')),
keyed AS (SELECT source_row_id, md5(concat_ws('-', coalesce(CAST(VendorID AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(tpep_pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(PULocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(DOLocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_unique_key, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type FROM clean)
SELECT trip_unique_key, COUNT(*) AS n_rows FROM keyed WHERE trip_unique_key IS NOT NULL GROUP BY trip_unique_key HAVING COUNT(*) > 1
