SELECT source_file, kind, COUNT(*) AS n_rows FROM (SELECT r.source_file, CASE WHEN NOT EXISTS (SELECT 1 FROM trips t WHERE t.VendorID IS NOT DISTINCT FROM r.VendorID AND t.tpep_pickup_datetime IS NOT DISTINCT FROM r.tpep_pickup_datetime AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM r.tpep_dropoff_datetime AND t.PULocationID IS NOT DISTINCT FROM r.PULocationID AND t.DOLocationID IS NOT DISTINCT FROM r.DOLocationID) THEN 'new' WHEN EXISTS (SELECT 1 FROM trips t WHERE t.VendorID IS NOT DISTINCT FROM r.VendorID AND t.tpep_pickup_datetime IS NOT DISTINCT FROM r.tpep_pickup_datetime AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM r.tpep_dropoff_datetime AND t.PULocationID IS NOT DISTINCT FROM r.PULocationID AND t.DOLocationID IS NOT DISTINCT FROM r.DOLocationID AND (t.fare_amount IS DISTINCT FROM r.fare_amount OR t.tip_amount IS DISTINCT FROM r.tip_amount OR t.total_amount IS DISTINCT FROM r.total_amount)) THEN 'correction' ELSE 'resend' END AS kind FROM trip_redeliveries r) GROUP BY source_file, kind
