SELECT * FROM (SELECT source_row_id, source_file, list_filter([CASE WHEN coalesce(trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan'), false) THEN NULL ELSE 'trip_distance' END, CASE WHEN coalesce(passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan'), false) THEN NULL ELSE 'passenger_count' END, CASE WHEN coalesce(fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan'), false) THEN NULL ELSE 'fare_amount' END, CASE WHEN coalesce(total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan'), false) THEN NULL ELSE 'total_amount' END, CASE WHEN coalesce(tpep_pickup_datetime IS NOT NULL, false) THEN NULL ELSE 'pickup_present' END, CASE WHEN coalesce(tpep_dropoff_datetime IS NOT NULL, false) THEN NULL ELSE 'dropoff_present' END, CASE WHEN coalesce(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime > tpep_pickup_datetime, false) THEN NULL ELSE 'dropoff_after_pickup' END], lambda x: x IS NOT NULL) AS failed_rules FROM trips) WHERE len(failed_rules) > 0
