"""Readers and writers for declared tables, the store, files, databases and scratch space."""
