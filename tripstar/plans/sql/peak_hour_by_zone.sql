WITH stg AS (SELECT source_row_id, PULocationID AS pickup_loc_id, DOLocationID AS dropoff_loc_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance, fare_amount, total_amount, driver_id FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
ids AS (SELECT pickup_loc_id AS location_id FROM stg UNION SELECT dropoff_loc_id FROM stg),
dim_locations AS (SELECT i.location_id, z.borough, z.zone, z.service_zone FROM ids i LEFT JOIN taxi_zones z ON i.location_id = z.location_id),
dim_time AS (SELECT time_id, CAST(time_id AS DATE) AS date, CAST(year(time_id) AS INTEGER) AS year, CAST(month(time_id) AS INTEGER) AS month, CAST(day(time_id) AS INTEGER) AS day, CAST(hour(time_id) AS INTEGER) AS hour, CAST(dayofweek(time_id) AS INTEGER) AS weekday FROM (SELECT pickup_time AS time_id FROM stg UNION SELECT dropoff_time FROM stg)),
star AS (SELECT s.source_row_id, s.pickup_time, CAST(s.pickup_time AS DATE) AS date, CAST(hour(s.pickup_time) AS INTEGER) AS hour, CAST(dayofweek(s.pickup_time) AS INTEGER) AS weekday, l.zone, s.total_amount, s.driver_id FROM stg s JOIN dim_time t ON s.pickup_time = t.time_id JOIN dim_locations l ON s.pickup_loc_id = l.location_id),
counts AS (SELECT zone, hour, COUNT(*) AS trip_count FROM star GROUP BY zone, hour)
SELECT zone, hour AS peak_hour, trip_count FROM (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY trip_count DESC, hour ASC) AS rn FROM counts) WHERE rn = 1 ORDER BY zone NULLS LAST
