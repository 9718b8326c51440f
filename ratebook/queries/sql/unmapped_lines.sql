SELECT * FROM unmapped
