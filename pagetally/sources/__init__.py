"""Readers and writers for dump files, the store, CSV reports and scratch tables."""
