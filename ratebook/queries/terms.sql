-- The terms that the statements in sql/ share.
WITH pending AS (SELECT * FROM price_batches WHERE status = 0),

pending_lines AS (SELECT l.*, b.effective_at FROM price_lines l JOIN pending b USING (batch_id)),

unmapped AS (SELECT * FROM price_lines ANTI JOIN price_mapping USING (service, destination)),

mapping AS (SELECT DISTINCT * FROM price_mapping),

newest AS (SELECT kind, model_id, max(model_version) AS version FROM model_versions GROUP BY ALL),

links AS (
    SELECT DISTINCT l.*
    FROM plan_links l
    JOIN newest n ON n.kind = 'plan' AND n.model_id = l.plan_id AND n.version = l.plan_version
),

-- Published headers, with their neighbours on the same card.
headers AS (
    SELECT *,
           row_number() OVER card AS place,
           lag(card_version) OVER card AS previous_version,
           lag(valid_from) OVER card AS previous_from,
           lead(valid_from) OVER card AS valid_to,
           lead(card_version) OVER card IS NULL AS is_latest
    FROM card_versions
    WHERE card_version > 0
    WINDOW card AS (PARTITION BY card_id ORDER BY card_version)
),

latest AS (
    SELECT card_id, card_version, valid_from,
           card_id IN (SELECT card_id FROM card_versions WHERE card_version = 0) AS has_draft
    FROM headers
    WHERE is_latest
),

-- Mapping rows with their ids, null where a code is unknown.
resolved AS MATERIALIZED (
    SELECT m.*, p.code_id AS package_id, s.code_id AS service_id, z.code_id AS zone_id,
           b.code_id AS band_id, u.code_id AS usage_id, r.code_id AS rate_type_id
    FROM mapping m
    LEFT JOIN catalog_codes p ON p.kind = 'package' AND p.code = m.package_code
    LEFT JOIN catalog_codes s ON s.kind = 'service' AND s.code = m.service_code
    LEFT JOIN catalog_codes z ON z.kind = 'zone' AND z.code = m.zone_name
    LEFT JOIN catalog_codes b ON b.kind = 'band' AND b.code = m.band_name
    LEFT JOIN catalog_codes u ON u.kind = 'usage' AND u.code = m.usage_code
    LEFT JOIN catalog_codes r ON r.kind = 'rate_type' AND r.code = m.rate_type_code
),

linked AS MATERIALIZED (
    SELECT DISTINCT r.*, l.card_id
    FROM resolved r JOIN links l USING (package_id, service_id, usage_id)
    WHERE l.card_id IS NOT NULL
),

-- Each source key of each batch with the published cards that it is linked to.
reach AS (
    SELECT DISTINCT b.batch_id, b.status, b.effective_at, service, destination, c.*,
           coalesce(c.valid_from > b.effective_at, false) AS is_later
    FROM price_batches b
    JOIN price_lines USING (batch_id)
    JOIN linked USING (service, destination)
    JOIN latest c USING (card_id)
),

entries AS (
    SELECT e.*, coalesce(zone_model_version = z.version AND time_model_version = t.version, false)
               AS is_current
    FROM card_entries e
    LEFT JOIN newest z ON z.kind = 'zone_model' AND z.model_id = e.zone_model_id
    LEFT JOIN newest t ON t.kind = 'time_model' AND t.model_id = e.time_model_id
),

cells AS MATERIALIZED (
    SELECT element_id, slot, e.card_id, zone_id, band_id, rate_type_id, tier, e.card_version,
           param_value, is_current, is_current AND c.card_id IS NOT NULL AS is_live
    FROM entries e
    JOIN card_elements USING (entry_id)
    JOIN card_params USING (element_id)
    LEFT JOIN latest c ON c.card_id = e.card_id AND c.card_version = e.card_version
    WHERE slot = CASE module_code WHEN 3 THEN 1 ELSE 4 END
      AND e.card_id IS NOT NULL AND zone_id IS NOT NULL
      AND band_id IS NOT NULL AND rate_type_id IS NOT NULL
),

rates AS (
    SELECT card_id, zone_id, band_id, rate_type_id, tier, card_version, is_live,
           max(param_value) AS rate
    FROM cells
    WHERE is_current AND param_value IS NOT NULL
    GROUP BY ALL
),

-- Mapping rows with the cells that they cover, in any card version.
covers AS MATERIALIZED (
    SELECT DISTINCT service, destination, package_code, service_code, zone_name, band_name,
           usage_code, rate_type_code, m.tier AS mapped_tier, c.*
    FROM linked m JOIN cells c USING (card_id, zone_id, band_id, rate_type_id)
    WHERE c.is_current AND m.tier IN (0, c.tier)
),

open_cards AS (SELECT DISTINCT batch_id, card_id FROM reach WHERE status = 0 AND NOT is_later),

-- Pending lines with the live cells that they cover on open cards.
offers AS (
    SELECT l.batch_id, l.price, c.*
    FROM pending_lines l
    JOIN covers c USING (service, destination)
    JOIN open_cards USING (batch_id, card_id)
    WHERE c.is_live
),

batch_prices AS (
    SELECT batch_id, card_id, zone_id, band_id, rate_type_id, tier,
           coalesce(offers.price::DOUBLE, param_value) AS price, offers.price IS NULL AS carried
    FROM offers
    UNION
    SELECT batch_id, card_id, zone_id, band_id, rate_type_id, tier, param_value, true
    FROM covers c JOIN open_cards USING (card_id)
    WHERE is_live AND destination IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM price_lines l WHERE l.service = c.service)
),

-- The draft cells that each pending batch, taken alone, writes.
draft_writes AS (
    SELECT batch_id, element_id, slot, tier, card_id, param_value AS old_value,
           price AS new_value, carried
    FROM (
        SELECT * FROM batch_prices
        QUALIFY count(*) OVER (
            PARTITION BY batch_id, card_id, zone_id, band_id, rate_type_id, tier ORDER BY carried
        ) = 1
    )
    JOIN cells USING (card_id, zone_id, band_id, rate_type_id, tier)
    WHERE card_version = 0
),

-- Targets with several prices in one batch, of any status.
target_conflicts AS (
    SELECT batch_id, m.* EXCLUDE (service, destination), count(DISTINCT price) AS n_prices,
           min(price) AS min_price, max(price) AS max_price
    FROM price_lines JOIN mapping m USING (service, destination)
    GROUP BY ALL
    HAVING n_prices > 1
),

next_versions AS (SELECT card_id, card_version + 1 AS card_version FROM latest WHERE has_draft),

publishable AS (
    SELECT e.* REPLACE (n.card_version AS card_version), x.* EXCLUDE (entry_id)
    FROM card_entries e JOIN next_versions n USING (card_id) JOIN card_elements x USING (entry_id)
    WHERE e.card_version = 0 AND (module_code IS NOT NULL OR has_external_charge)
),

file_texts AS (
    SELECT DISTINCT file_name, line_no, raw_line, regexp_replace(raw_line, '\r$', '') AS text
    FROM price_inbox
    WHERE line_no > 1 AND text <> ''
),

file_fields AS (
    SELECT *,
           replace('^F;F;F$', 'F', '("(?:[^"]|"")*"|[^";]*)') AS form,
           regexp_matches(text, form) AS is_wellformed,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN [regexp_extract(text, form, 1), regexp_extract(text, form, 2),
                          regexp_extract(text, form, 3)]] AS fields,
           trim(fields[3], ' ') AS number
    FROM file_texts
),

parsed AS (
    SELECT file_name, line_no, raw_line,
           CASE WHEN NOT is_wellformed THEN 'malformed'
                WHEN '' IN (fields[1], fields[2]) THEN 'missing_key'
                WHEN length(fields[1]) > 128 OR length(fields[2]) > 128 THEN 'too_long'
                WHEN NOT regexp_full_match(number, '(-?[0-9]+([.][0-9]+)?)?') THEN 'bad_price'
                WHEN number <> '' AND try_cast(number AS DECIMAL(10, 4)) IS NULL THEN 'overflow'
           END AS reason,
           if(reason IS NULL, fields[1], NULL) AS service,
           if(reason IS NULL, fields[2], NULL) AS destination,
           if(reason IS NULL, try_cast(number AS DECIMAL(10, 4)), NULL) AS price
    FROM file_fields
)
