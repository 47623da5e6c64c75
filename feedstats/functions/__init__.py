"""Column-level helpers: the JSON payload codec and clock stamps."""
