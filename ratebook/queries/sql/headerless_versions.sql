WITH zones AS (SELECT card_id, card_version, count(*) AS n FROM card_zones GROUP BY ALL),
children AS (SELECT card_id, card_version, count(*) AS n FROM card_entries GROUP BY ALL),
used AS (
    SELECT card_id, card_version, coalesce(z.n, 0) AS n_zones, coalesce(c.n, 0) AS n_entries
    FROM zones z FULL JOIN children c USING (card_id, card_version)
)
SELECT u.*, u.card_version - l.card_version AS publishes_until
FROM used u
ANTI JOIN card_versions USING (card_id, card_version)
LEFT JOIN latest l ON l.card_id = u.card_id AND l.card_version < u.card_version
WHERE u.card_id IS NOT NULL AND u.card_version > 0
