"""Readers and writers: tables, landed CSV, history and clean tables."""
