SELECT * FROM draft_writes
