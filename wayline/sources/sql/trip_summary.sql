SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       pickup_zip,
       SUM(trip_distance) AS trip_distance,
       SUM(fare_amount) AS fare_amount
FROM {trips}
GROUP BY 1, 2
