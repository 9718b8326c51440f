SELECT batch_id, service, destination, price, if(is_mapped, status, 10) AS status,
       bool_and(is_mapped IS NOT NULL) OVER (PARTITION BY batch_id) AS batch_is_valid
FROM pending_lines
LEFT JOIN (SELECT DISTINCT service, destination, true AS is_mapped FROM mapping)
    USING (service, destination)
