-- Trips per zone and hour against the median of the same weekday and hour, hours without trips included.
WITH period AS (
  SELECT CAST(min(regexp_extract(source_file, '\d{4}-\d{2}')) || '-01' AS TIMESTAMP) AS first_hour,
    CAST(max(regexp_extract(source_file, '\d{4}-\d{2}')) || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH AS end_hour
  FROM trips
), valid AS (
  SELECT PULocationID AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start
  FROM (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime), period
  WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime >= first_hour AND tpep_pickup_datetime < end_hour
), hours AS (
  SELECT unnest(generate_series(first_hour, end_hour - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start FROM period
), counts AS (
  SELECT z.location_id, h.hour_start, count(v.location_id) AS trip_count
  FROM (SELECT DISTINCT location_id FROM valid) z CROSS JOIN hours h
  LEFT JOIN valid v ON v.location_id = z.location_id AND v.hour_start = h.hour_start
  GROUP BY ALL
), usual AS (
  SELECT *, median(trip_count) OVER (PARTITION BY location_id, dayofweek(hour_start), hour(hour_start)) AS expected FROM counts
)
SELECT *, (trip_count - expected) / sqrt(expected + 1) AS deviation FROM usual
WHERE abs((trip_count - expected) / sqrt(expected + 1)) >= 4
