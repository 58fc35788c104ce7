-- Trips running at every start, end and midnight, counted one by one.
WITH different AS (
  SELECT DISTINCT driver_id, VendorID, tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e, PULocationID, DOLocationID FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
), days AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS moment FROM different
), moments AS (SELECT s AS moment FROM different UNION SELECT e FROM different UNION SELECT moment FROM days),
levels AS (
  SELECT m.moment, count(d.s) AS running FROM moments m LEFT JOIN different d ON d.s <= m.moment AND m.moment < d.e GROUP BY m.moment
), lengths AS (
  SELECT CAST(moment AS DATE) AS date, moment, running,
    epoch_us(coalesce(lead(moment) OVER (PARTITION BY CAST(moment AS DATE) ORDER BY moment), date_trunc('day', moment) + INTERVAL 1 DAY) - moment) AS length
  FROM levels
), peaks AS (SELECT *, max(running) OVER (PARTITION BY date) AS peak FROM lengths)
SELECT date, peak AS peak_trips, min(moment) AS peak_from, CAST(sum(length) AS BIGINT) / 6e7 AS peak_minutes
FROM peaks WHERE running = peak AND peak > 0 GROUP BY date, peak
