WITH mismatches AS (
    SELECT DISTINCT l.batch_id, service, destination, package_code, service_code, zone_name,
           band_name, usage_code, rate_type_code, mapped_tier AS tier, price,
           if(w.carried IS NULL, param_value, w.new_value) AS draft_value
    FROM pending_lines l
    JOIN covers c USING (service, destination)
    LEFT JOIN draft_writes w USING (batch_id, element_id, slot, tier)
    WHERE card_version = 0 AND draft_value <> price::DOUBLE
)
SELECT *, concat_ws('|', service, destination, package_code, service_code, zone_name, band_name,
                    usage_code, rate_type_code, tier, price,
                    CASE WHEN isnan(draft_value) THEN 'NaN'
                         WHEN isinf(draft_value) THEN replace(draft_value::TEXT, 'inf', 'Infinity')
                         ELSE draft_value::TEXT::DECIMAL(38, 4)::TEXT END) AS message
FROM mismatches
