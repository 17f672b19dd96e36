"""The warehouse jobs: reset, load staging, build the star schema, report."""
