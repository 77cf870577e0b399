"""Restartable Structured Streaming jobs over landing folders.

``jobs`` starts the streams and reads their results; ``results`` keeps
their additive per-batch states exactly once.
"""
