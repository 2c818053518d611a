"""DataFrame-to-DataFrame operators over price series, responses and history lines."""
