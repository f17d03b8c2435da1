"""Incremental maintenance of tables from streams of landed files."""
