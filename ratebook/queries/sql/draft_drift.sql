SELECT card_id, zone_id, band_id, rate_type_id, tier,
       CASE WHEN live.rate IS NULL THEN 'added' WHEN draft.rate IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       live.rate AS live_rate, draft.rate AS draft_rate
FROM (SELECT * FROM rates WHERE is_live) live
FULL JOIN (SELECT * FROM rates SEMI JOIN latest USING (card_id) WHERE card_version = 0) draft
    USING (card_id, zone_id, band_id, rate_type_id, tier)
WHERE live.rate IS DISTINCT FROM draft.rate
