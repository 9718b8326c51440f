SELECT * FROM target_conflicts SEMI JOIN pending USING (batch_id)
