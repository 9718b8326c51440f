"""Generic join, window, graph and scratch table utilities for large, skewed datasets."""
