SELECT element_id, slot, card_id, zone_id, band_id, rate_type_id, tier, card_version,
       param_value AS price
FROM cells
