"""Preparation of training text for language models: count, clean, deduplicate, pack, shard."""
