"""Readers for every input: stored tables, watchlists, history CSVs, quote services."""
