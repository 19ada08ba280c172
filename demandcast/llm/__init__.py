"""Jobs that prepare text corpora for training language models: scoring, filtering, dedup, mixing, packing, search."""
