"""Preparation of text for training language models: cleaning, deduplication,
decontamination, mixing, tokenised output and scoring, as Spark jobs."""
