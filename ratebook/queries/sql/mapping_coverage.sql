WITH counts AS (
    SELECT card_id,
           (SELECT count(DISTINCT (zone_id, band_id, rate_type_id, tier)) FROM cells c
            WHERE c.card_id = latest.card_id AND is_live) AS n_addresses,
           (SELECT count(DISTINCT (zone_id, band_id, rate_type_id, tier)) FROM covers c
            WHERE c.card_id = latest.card_id AND is_live
              AND service IS NOT NULL AND destination IS NOT NULL) AS n_covered
    FROM latest
)
SELECT *, n_covered / nullif(n_addresses, 0) AS covered_share FROM counts
