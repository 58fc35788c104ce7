-- Each dropoff with the same driver's next pickup within four hours.
WITH valid AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime AND driver_id IS NOT NULL),
waits AS (
  SELECT a.DOLocationID AS dropoff_loc_id, epoch_us(b.tpep_pickup_datetime - a.tpep_dropoff_datetime) AS wait, b.PULocationID AS next_loc_id
  FROM valid a JOIN valid b ON a.driver_id = b.driver_id
    AND b.tpep_pickup_datetime BETWEEN a.tpep_dropoff_datetime AND a.tpep_dropoff_datetime + INTERVAL 4 HOUR
  QUALIFY row_number() OVER (PARTITION BY a.source_row_id ORDER BY b.tpep_pickup_datetime, b.source_row_id) = 1
)
SELECT dropoff_loc_id, count(*) AS total_waits, median(wait) / 6e7 AS median_wait_minutes,
  avg(CASE WHEN next_loc_id = dropoff_loc_id THEN 1 ELSE 0 END) AS same_zone_share
FROM waits GROUP BY dropoff_loc_id
