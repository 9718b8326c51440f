SELECT element_id, slot, tier, try_cast(param_value::TEXT AS DECIMAL(10, 4)) AS amount,
       amount::DOUBLE IS DISTINCT FROM param_value AS is_lossy
FROM card_params
