"""Readers and writers: input tables, JSON and CSV formats, stored tables and external systems."""
