"""Shared test helpers: input builders, brute-force checks and result comparisons."""
