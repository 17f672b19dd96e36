"""Readers for raw files and snapshots, and warehouse table storage."""
