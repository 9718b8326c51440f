SELECT z.* REPLACE (n.card_version AS card_version)
FROM card_zones z JOIN next_versions n USING (card_id)
WHERE z.card_version = 0
