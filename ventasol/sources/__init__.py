"""Readers for the input tables and the market-model result files."""
