WITH asked AS (
    SELECT DISTINCT batch_id, package_id, service_id, usage_id, true AS is_asked
    FROM pending_lines JOIN resolved USING (service, destination)
)
SELECT batch_id, plan_id, count(DISTINCT card_id) AS n_cards,
       count(DISTINCT (package_id, service_id, usage_id)) AS n_uses,
       count(DISTINCT (package_id, service_id, usage_id)) FILTER (is_asked IS NULL) AS n_side_uses
FROM (SELECT DISTINCT batch_id, card_id FROM reach WHERE status = 0)
JOIN links USING (card_id)
LEFT JOIN asked USING (batch_id, package_id, service_id, usage_id)
GROUP BY ALL
