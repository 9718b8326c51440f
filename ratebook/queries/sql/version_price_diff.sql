WITH newer AS (
    SELECT card_id, zone_id, band_id, rate_type_id, tier, card_version, previous_version,
           rate AS new_rate
    FROM headers JOIN rates USING (card_id, card_version)
    WHERE previous_version IS NOT NULL
),
older AS (
    SELECT h.card_id, zone_id, band_id, rate_type_id, tier, h.card_version, previous_version,
           rate AS old_rate
    FROM headers h JOIN rates r ON r.card_id = h.card_id AND r.card_version = h.previous_version
)
SELECT card_id, zone_id, band_id, rate_type_id, tier, card_version, previous_version,
       CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       old_rate, new_rate
FROM newer NATURAL FULL JOIN older
WHERE old_rate IS DISTINCT FROM new_rate
