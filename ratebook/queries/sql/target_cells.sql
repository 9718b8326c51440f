SELECT DISTINCT service, destination, element_id, card_id, zone_id, band_id, rate_type_id, tier,
       card_version, param_value AS price
FROM covers
WHERE is_live OR card_version = 0
