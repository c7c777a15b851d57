"""Readers of the raw inputs (lines, count files, side lists, link text) and text and table sinks."""
