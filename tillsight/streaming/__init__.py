"""Structured Streaming jobs that keep sales totals current as extract files arrive."""
