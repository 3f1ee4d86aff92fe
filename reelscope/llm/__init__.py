"""Operators that prepare a text corpus for training: scoring, de-duplication, extraction, mixing, packing and output."""
