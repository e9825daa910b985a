"""Readers, writers and the staged table store."""
