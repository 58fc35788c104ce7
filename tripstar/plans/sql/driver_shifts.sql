WITH valid AS (SELECT driver_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, total_amount FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime AND driver_id IS NOT NULL),
ordered AS (SELECT *, max(d) OVER (PARTITION BY driver_id ORDER BY p, d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM valid),
numbered AS (SELECT *, count(*) FILTER (until IS NULL OR p > until + INTERVAL 4 HOUR) OVER (PARTITION BY driver_id ORDER BY p, d ROWS UNBOUNDED PRECEDING) AS shift FROM ordered),
shifts AS (SELECT driver_id, min(p) AS shift_start, max(d) AS shift_end, count(*) AS total_trips, CAST(sum(CAST(total_amount AS DECIMAL(24,4))) AS DOUBLE) AS total_revenue,
  CAST(sum(greatest(0, epoch_us(d) - epoch_us(greatest(p, coalesce(until, p))))) AS DOUBLE) / 60000000.0 AS occupied_minutes FROM numbered GROUP BY driver_id, shift)
SELECT *, total_revenue / ((epoch_us(shift_end) - epoch_us(shift_start)) / 60000000.0 / 60) AS revenue_per_hour FROM shifts
