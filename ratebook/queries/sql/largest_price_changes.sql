WITH controlled AS MATERIALIZED (
    SELECT DISTINCT service, destination, card_id, zone_id, band_id, rate_type_id, tier, rate
    FROM covers c JOIN rates USING (card_id, zone_id, band_id, rate_type_id, tier, card_version)
    WHERE c.is_live AND rate > 0 AND isfinite(rate)
),
moves AS (
    SELECT DISTINCT batch_id, card_id, zone_id, band_id, rate_type_id, tier, rate AS old_rate,
           price AS new_price, (price::DOUBLE - rate) / rate AS change_ratio
    FROM pending_lines JOIN controlled USING (service, destination)
    WHERE rate <> price::DOUBLE
)
SELECT batch_id,
       row_number() OVER (
           PARTITION BY batch_id
           ORDER BY abs(change_ratio) DESC, card_id, zone_id, band_id, rate_type_id, tier, new_price
       )::INTEGER AS move_rank,
       * EXCLUDE (batch_id)
FROM moves
QUALIFY move_rank <= 5
