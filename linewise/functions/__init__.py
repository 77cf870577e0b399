"""Column expressions: Java-style splitting, trimming, token counts and rendering.

``text`` holds the splitting rules (fields, tokens, trims) and ``render`` the
text forms of keys and values.  Everything returns a ``Column`` built from
``pyspark.sql.functions``; only :func:`render.double_text` uses Python.
"""
