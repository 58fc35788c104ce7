SELECT zone, COUNT(DISTINCT location_id) AS n_ids FROM taxi_zones WHERE zone IS NOT NULL GROUP BY zone HAVING COUNT(DISTINCT location_id) >= 2
