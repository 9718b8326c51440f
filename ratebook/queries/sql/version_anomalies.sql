SELECT card_id, card_version, 'gap' AS anomaly
FROM headers WHERE card_version > coalesce(previous_version, 0) + 1
UNION ALL
SELECT card_id, card_version, 'undated' FROM headers WHERE valid_from IS NULL
UNION ALL
SELECT card_id, card_version, 'same_date' FROM headers WHERE valid_from = previous_from
UNION ALL
SELECT card_id, card_version, 'out_of_order'
FROM headers h
WHERE EXISTS (SELECT 1 FROM headers low
              WHERE low.card_id = h.card_id AND low.place < h.place AND low.valid_from > h.valid_from)
UNION ALL
SELECT card_id, card_version, 'no_draft' FROM latest WHERE NOT has_draft
UNION ALL
SELECT card_id, card_version, 'never_published'
FROM card_versions ANTI JOIN latest USING (card_id) WHERE card_version = 0
