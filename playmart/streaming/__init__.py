"""Incrementally update warehouse tables from streams of events or raw log lines.

Late data is accepted with no time limit, so a watermark could never evict state. State is therefore stored in
warehouse tables rather than in executor memory, and each job is a function that applies one micro-batch to them.
"""
