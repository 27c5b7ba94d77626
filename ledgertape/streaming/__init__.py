"""Restartable streaming queries over files in a landing zone.

None of them uses a watermark. A watermark is global, while progress here is per ticker, so it would drop the history
of a newly tracked company as late data. Instead, every batch handler is idempotent, so replaying a batch is a no-op.
"""
