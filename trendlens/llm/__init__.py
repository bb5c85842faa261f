"""Operators for preparing training text: tagging, filtering, near-duplicate
detection, mixing, tokenizing and packing of document tables."""
