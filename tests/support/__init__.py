"""Shared test helpers: synthetic tables, brute-force reference models and assertions."""
