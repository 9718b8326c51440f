WITH live AS (SELECT * FROM covers WHERE is_live),
effective AS (
    SELECT * FROM live
    SEMI JOIN (SELECT * FROM cells WHERE card_version = 0)
        USING (card_id, zone_id, band_id, rate_type_id, tier)
),
keys AS (
    SELECT service, destination, count(*) AS n_targets
    FROM mapping ANTI JOIN effective USING (service, destination)
    GROUP BY ALL
)
SELECT DISTINCT batch_id, service, destination,
       CASE WHEN reach.card_id IS NULL THEN 'no_card'
            WHEN live.card_id IS NULL THEN 'no_live_cell'
            ELSE 'no_draft_cell' END AS reason,
       n_targets
FROM pending_lines
JOIN keys USING (service, destination)
LEFT JOIN reach USING (batch_id, service, destination)
LEFT JOIN live USING (service, destination)
