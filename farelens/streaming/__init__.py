"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns an unstarted writer, so the caller chooses the source, the trigger
and the checkpoint. No job uses a watermark, because late messages must never be dropped. Per-message state is looked
up in tables instead, and every micro-batch is idempotent, so it can be safely replayed after a crash.
"""
