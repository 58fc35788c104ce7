SELECT * FROM (SELECT source_row_id, source_file, tpep_pickup_datetime, CAST((year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime)) - (CAST(regexp_extract(source_file, 'yellow_tripdata_(\d{4})-(\d{2})', 1) AS INTEGER) * 12 + CAST(regexp_extract(source_file, 'yellow_tripdata_(\d{4})-(\d{2})', 2) AS INTEGER)) AS INTEGER) AS months_off FROM trips WHERE tpep_pickup_datetime IS NOT NULL) WHERE months_off <> 0
