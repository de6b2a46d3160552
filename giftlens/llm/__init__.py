"""Preparing text for language-model training: quality rules, duplicate
removal, secret scans, mixing, packing, chat formatting and fingerprints."""
