"""Training-data preparation: cleaning, de-duplicating, mixing and packing text corpora."""
