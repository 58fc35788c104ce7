-- Valid versions of each file's trips that held before each later month began.
WITH history AS (
-- Originals and redeliveries, each valid until the next redelivery of its trip key.
WITH redelivered AS (
  SELECT * FROM trip_redeliveries
  QUALIFY row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, redelivered_at
    ORDER BY source_row_id DESC) = 1
), versions AS (
  SELECT *, CAST(NULL AS TIMESTAMP) AS valid_from FROM trips
  UNION ALL
  SELECT * EXCLUDE (redelivered_at), redelivered_at FROM redelivered
)
SELECT v.*, (
  SELECT min(r.redelivered_at) FROM redelivered r
  WHERE r.VendorID IS NOT DISTINCT FROM v.VendorID
    AND r.tpep_pickup_datetime IS NOT DISTINCT FROM v.tpep_pickup_datetime
    AND r.tpep_dropoff_datetime IS NOT DISTINCT FROM v.tpep_dropoff_datetime
    AND r.PULocationID IS NOT DISTINCT FROM v.PULocationID
    AND r.DOLocationID IS NOT DISTINCT FROM v.DOLocationID
    AND (v.valid_from IS NULL OR r.redelivered_at > v.valid_from)
) AS valid_to
FROM versions v
), months AS (
  SELECT source_file, unnest(generate_series(
    CAST(regexp_extract(source_file, '\d{4}-\d{2}') || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH,
    (SELECT date_trunc('month', max(redelivered_at)) + INTERVAL 1 MONTH FROM trip_redeliveries), INTERVAL 1 MONTH)) AS as_of
  FROM (SELECT DISTINCT source_file FROM trips)
)
SELECT m.source_file, m.as_of, count(h.source_row_id) AS total_trips,
  coalesce(CAST(sum(CAST(h.total_amount AS DECIMAL(24,4))) AS DOUBLE), 0) AS total_revenue
FROM months m LEFT JOIN (SELECT * FROM history WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 1 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime) h
  ON h.source_file = m.source_file AND (h.valid_from IS NULL OR h.valid_from < m.as_of) AND (h.valid_to IS NULL OR h.valid_to >= m.as_of)
GROUP BY ALL
