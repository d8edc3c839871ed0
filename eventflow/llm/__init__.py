"""Preparing text for language models: quality, chat formatting, page extraction,
token files, vector search, secrets, near-duplicates, languages, BPE and
benchmark contamination."""
