"""Complete jobs over a folder of tables; each function takes (spark, root)."""
