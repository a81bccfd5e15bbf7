"""Tokenization, sequence packing and token counting in flat files."""
