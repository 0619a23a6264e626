"""Streaming jobs: tables or folders read as streams, results kept in stored tables."""
