"""Idempotent jobs that keep stored tables consistent as data is redelivered, corrected or deleted."""
