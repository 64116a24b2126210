"""Incrementally maintained reports over arriving export files."""
