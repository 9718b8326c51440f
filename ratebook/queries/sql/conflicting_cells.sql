SELECT batch_id, card_id, zone_id, band_id, rate_type_id, tier, count(DISTINCT price) AS n_prices,
       min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT (service, destination)) AS n_keys
FROM offers
WHERE price IS NOT NULL
GROUP BY ALL
HAVING n_prices > 1
