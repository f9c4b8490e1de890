"""Operators for preparing language-model training text: cleaning, deduplication,
decontamination, mixing and tokenised output."""
