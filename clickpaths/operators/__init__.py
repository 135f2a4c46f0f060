"""Path operators: ordering histories, resolving paths, counting, ranking and statistics."""
