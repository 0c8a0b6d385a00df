"""Readers and writers for input tables, workbooks, interchange formats and incrementally updated tables."""
