SELECT element_id, card_id, zone_id, band_id, rate_type_id, tier, card_version,
       (SELECT code FROM catalog_codes WHERE kind = 'zone' AND code_id = zone_id) AS zone_name,
       (SELECT code FROM catalog_codes WHERE kind = 'band' AND code_id = band_id) AS band_name,
       (SELECT code FROM catalog_codes WHERE kind = 'rate_type' AND code_id = rate_type_id)
           AS rate_type_code,
       param_value AS price
FROM cells
WHERE is_live OR is_current AND card_version = 0
