"""Readers and writers for the raw topics and the warehouse tables."""
