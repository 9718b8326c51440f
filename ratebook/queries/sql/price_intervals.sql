WITH marked AS (
    SELECT *, (lag(place) OVER address = place - 1 AND lag(rate) OVER address = rate) IS NOT TRUE
                  AS starts_run
    FROM rates JOIN headers USING (card_id, card_version)
    WINDOW address AS (PARTITION BY card_id, zone_id, band_id, rate_type_id, tier ORDER BY place)
),
runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (
                  PARTITION BY card_id, zone_id, band_id, rate_type_id, tier ORDER BY place
              ) AS run
    FROM marked
)
SELECT card_id, zone_id, band_id, rate_type_id, tier, min(card_version) AS first_version,
       max(card_version) AS last_version, rate, first(valid_from ORDER BY place) AS valid_from,
       last(valid_to ORDER BY place) AS valid_to, bool_or(is_latest) AS is_latest
FROM runs
GROUP BY card_id, zone_id, band_id, rate_type_id, tier, run, rate
