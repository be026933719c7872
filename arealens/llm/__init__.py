"""Operators for preparing text corpora at scale: filtering, de-duplication, mixing, tokens, archives."""
