"""Idempotent batch write jobs. Each can be rerun, including after a crash, without losing or duplicating rows."""
