"""Preparing text corpora for training language models: finding copies, benchmark
passages, toxic text, credentials and personal data, extracting page text, and
writing and packing token ids."""
