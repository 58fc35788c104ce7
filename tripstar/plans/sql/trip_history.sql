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
