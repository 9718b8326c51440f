WITH used AS (
    SELECT kind, code, count(*) AS n_uses
    FROM (SELECT unnest(['package', 'service', 'zone', 'band', 'usage', 'rate_type']) AS kind,
                 unnest([package_code, service_code, zone_name, band_name, usage_code,
                         rate_type_code]) AS code
          FROM price_mapping)
    GROUP BY ALL
)
SELECT kind, code, n_uses, count(c.code_id) AS n_matches,
       CASE WHEN n_matches = 0 THEN 'unknown' WHEN n_matches = 1 THEN 'ok' ELSE 'ambiguous' END
           AS outcome,
       if(n_matches = 1, max(c.code_id), NULL) AS code_id
FROM used LEFT JOIN catalog_codes c USING (kind, code)
GROUP BY kind, code, n_uses
