"""Training-data preparation on Spark: deduplication, filtering, tokenising and packing of text corpora."""
