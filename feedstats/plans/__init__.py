"""Complete jobs over a folder of feed tables; each takes (spark, base_dir)."""
