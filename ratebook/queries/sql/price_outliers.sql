WITH usable AS (SELECT * FROM rates WHERE is_live AND rate > 0 AND isfinite(rate)),
peers AS (
    SELECT card_id, band_id, rate_type_id, count(*) AS n_peers, list(rate ORDER BY rate) AS sorted
    FROM usable
    GROUP BY ALL
)
SELECT card_id, zone_id, band_id, rate_type_id, tier, rate,
       (sorted[(n_peers + 1) // 2] + sorted[n_peers // 2 + 1]) / 2 AS median_rate, n_peers
FROM usable JOIN peers USING (card_id, band_id, rate_type_id)
WHERE n_peers >= 5 AND (rate > 20 * median_rate OR rate * 20 < median_rate)
