SELECT source_row_id, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS trip_duration_minutes FROM trips
