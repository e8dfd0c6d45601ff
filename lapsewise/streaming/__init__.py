"""Structured Streaming jobs that ingest files from a landing directory.

No job uses a watermark: rows may arrive years late and must still be counted, so results never depend on micro-batch
boundaries or restarts.
"""
