"""Structured Streaming jobs: the fact, monthly sales and country units kept
current from a stream of invoice lines; landed track files loaded as they
arrive; daily sales with a lateness bound."""
