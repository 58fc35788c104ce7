WITH clean AS (SELECT * FROM trips WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') AND passenger_count > 0 AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT VendorID, COUNT(*) AS n_rows FROM clean WHERE VendorID IS NOT NULL AND VendorID NOT IN (1, 2) GROUP BY VendorID
