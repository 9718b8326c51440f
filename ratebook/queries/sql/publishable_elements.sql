SELECT card_id, card_version, element_id, entry_id, quantity_id, module_code, logical_quantity_id,
       element_scale, pricing_type, alternative_id
FROM publishable
