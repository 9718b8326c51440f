SELECT * FROM card_versions SEMI JOIN latest USING (card_id, card_version)
