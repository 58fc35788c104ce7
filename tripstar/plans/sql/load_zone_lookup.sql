SELECT location_id, borough, zone, service_zone FROM taxi_zones
