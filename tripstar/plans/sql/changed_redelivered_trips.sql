SELECT r.source_row_id AS redelivery_row_id, t.source_row_id AS trip_row_id, r.redelivered_at, t.fare_amount AS old_fare, r.fare_amount AS new_fare, t.tip_amount AS old_tip, r.tip_amount AS new_tip, t.total_amount AS old_total, r.total_amount AS new_total
FROM trip_redeliveries r JOIN trips t ON r.VendorID IS NOT DISTINCT FROM t.VendorID AND r.tpep_pickup_datetime IS NOT DISTINCT FROM t.tpep_pickup_datetime AND r.tpep_dropoff_datetime IS NOT DISTINCT FROM t.tpep_dropoff_datetime AND r.PULocationID IS NOT DISTINCT FROM t.PULocationID AND r.DOLocationID IS NOT DISTINCT FROM t.DOLocationID
WHERE t.fare_amount IS DISTINCT FROM r.fare_amount OR t.tip_amount IS DISTINCT FROM r.tip_amount OR t.total_amount IS DISTINCT FROM r.total_amount
