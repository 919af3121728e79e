"""Operators for preparing text corpora: tokenising, de-duplicating, scanning, searching, packing."""
