-- Gaps of more than six hours between a zone's pickups, or from its last pickup to the latest of any zone.
WITH pickups AS (
  SELECT PULocationID AS location_id, tpep_pickup_datetime AS t,
    CAST(regexp_extract(source_file, '\d{4}-\d{2}') || '-01' AS DATE) AS file_month
  FROM (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime)
  WHERE PULocationID IS NOT NULL
), counted AS (
  SELECT location_id, t FROM pickups
  WHERE date_trunc('month', t) IN (file_month, file_month - INTERVAL 1 MONTH)
), spells AS (
  SELECT location_id, t AS quiet_from, lead(t) OVER (PARTITION BY location_id ORDER BY t) AS quiet_until,
    (SELECT max(t) FROM counted) AS latest
  FROM counted
)
SELECT location_id, quiet_from, quiet_until, epoch_us(coalesce(quiet_until, latest) - quiet_from) / 3.6e9 AS quiet_hours
FROM spells WHERE coalesce(quiet_until, latest) - quiet_from > INTERVAL 6 HOUR
