"""Structured Streaming jobs that keep tables up to date as source files arrive.

No job sets a watermark, because late rows must never be dropped. Every micro-batch is idempotent,
so results do not depend on arrival order, batch boundaries or restarts.
"""
