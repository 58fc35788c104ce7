-- Every pair of rows with equal vendor and zones and both times at most a minute apart.
SELECT a.source_row_id AS first_row_id, b.source_row_id AS second_row_id,
  abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) / 1e6 AS pickup_gap_seconds,
  abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) / 1e6 AS dropoff_gap_seconds,
  a.total_amount IS NOT DISTINCT FROM b.total_amount AS same_total
FROM trips a JOIN trips b
  ON a.source_row_id < b.source_row_id
  AND a.VendorID IS NOT DISTINCT FROM b.VendorID
  AND a.PULocationID IS NOT DISTINCT FROM b.PULocationID
  AND a.DOLocationID IS NOT DISTINCT FROM b.DOLocationID
  AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 60000000
  AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 60000000
