"""Readers and writers for the storage layer."""
