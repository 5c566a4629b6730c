"""Preparing documents for training language models: filtering, deduplication,
decontamination, tokenising, packing and sharding, as Spark jobs over a table of documents."""
