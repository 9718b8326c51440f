WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY card_id) AS size
    FROM (SELECT DISTINCT card_id, zone_id, band_id, rate_type_id, rate
          FROM rates WHERE is_live AND rate > 0)
    QUALIFY size >= 3
)
SELECT a.card_id AS card_a, b.card_id AS card_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM items a JOIN items b USING (zone_id, band_id, rate_type_id, rate)
WHERE a.card_id < b.card_id
GROUP BY a.card_id, b.card_id, a.size, b.size
HAVING similarity >= 0.6
