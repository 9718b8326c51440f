SELECT batch_id, service, destination, price, m.* EXCLUDE (service, destination)
FROM pending_lines JOIN mapping m USING (service, destination)
