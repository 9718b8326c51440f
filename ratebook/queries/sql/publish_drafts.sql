SELECT card_id, card_version,
       (SELECT count(*) FROM card_zones z WHERE z.card_id = n.card_id AND z.card_version = 0)
           AS n_zones,
       (SELECT count(DISTINCT (zone_model_id, zone_model_version, zone_id, time_model_id,
                               time_model_version, band_id, rate_type_id, row_version, rating_flag,
                               external_scale))
        FROM publishable p WHERE p.card_id = n.card_id) AS n_entries,
       (SELECT count(*) FROM publishable p WHERE p.card_id = n.card_id) AS n_elements,
       (SELECT count(*) FROM publishable p JOIN card_params USING (element_id)
        WHERE p.card_id = n.card_id AND module_code IS NOT NULL) AS n_params
FROM next_versions n
