WITH progress AS (
    SELECT *, 1 AS stage FROM mapping
    UNION ALL BY NAME SELECT *, 2 AS stage FROM resolved WHERE COLUMNS('_id$') IS NOT NULL
),
known AS (SELECT * FROM linked WHERE COLUMNS('_id$') IS NOT NULL),
stages AS (
    SELECT * FROM progress
    UNION ALL BY NAME SELECT *, 3 AS stage FROM known
    UNION ALL BY NAME SELECT *, 4 AS stage FROM known SEMI JOIN latest USING (card_id)
    UNION ALL BY NAME
    SELECT m.*, if(m.tier IN (0, c.tier), 6, 5) AS stage
    FROM known m JOIN cells c USING (card_id, zone_id, band_id, rate_type_id)
    WHERE is_live
)
SELECT service, destination, package_code, service_code, zone_name, band_name, usage_code,
       rate_type_code, tier,
       ['unknown_code', 'no_link', 'unpublished', 'no_cell', 'no_tier'][max(stage)] AS reason
FROM stages
GROUP BY ALL
HAVING max(stage) < 6
