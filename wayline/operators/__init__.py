"""Relational building blocks: aggregates, profiles, diffs, caps, file
analyses, table sinks, merges and validation reports."""
