WITH mart AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count >= 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT source_row_id, CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date, fare_amount, dense_rank() OVER (PARTITION BY CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) ORDER BY fare_amount DESC NULLS FIRST) AS fare_rank FROM mart
