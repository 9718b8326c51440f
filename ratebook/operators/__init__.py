"""Set-based DataFrame transformations that never loop over individual batches or cards."""
