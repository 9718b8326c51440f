WITH in_force AS (
    SELECT as_of, card_id, max(card_version) AS card_version
    FROM unnest(['2024-01-01', '2024-07-01', '2025-01-01']::TIMESTAMP[]) moments (as_of)
    JOIN headers ON valid_from <= as_of
    GROUP BY ALL
)
SELECT as_of, card_id, zone_id, band_id, rate_type_id, tier, card_version, rate
FROM in_force JOIN rates USING (card_id, card_version)
