"""Readers and writers for files, stored tables, object stores, databases and brokers."""
