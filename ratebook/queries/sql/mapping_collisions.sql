SELECT card_id, zone_id, band_id, rate_type_id, tier,
       count(DISTINCT (service, destination)) AS n_keys,
       min(service) AS first_service,
       first(destination ORDER BY service, destination) AS first_destination,
       max(service) AS last_service,
       last(destination ORDER BY service, destination) AS last_destination
FROM covers
WHERE is_live AND service IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
HAVING n_keys > 1
