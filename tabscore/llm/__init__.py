"""Operators that prepare text for training language models: filter, de-duplicate, link, tokenize, store."""
