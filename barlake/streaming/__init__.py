"""Structured Streaming jobs: landed files and saved responses as they arrive.

Every job keeps a checkpoint, so a stopped job resumes where it stopped: the
file source records which files it has taken, and stateful operators keep
their state in the checkpoint's state store.
"""
