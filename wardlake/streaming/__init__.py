"""Incremental loads. Each call processes the data that arrived since the previous call, then returns."""
