"""Reusable relational operators (dedup, ranking, top-k, unions) and the
Python-backed stages (keyword picking, model scoring)."""
