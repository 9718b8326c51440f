"""Reports on batches, the mapping and the catalog. The load pipeline does not depend on them."""
