SELECT * FROM next_versions
