"""Operators for preparing text corpora: packing, deduplication,
decontamination, archives, secret scans, chat formatting, URL filters and
toxicity. Each module holds one operator."""
