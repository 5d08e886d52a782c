"""Corpus preparation for language-model training: cleaning, de-duplication, mixing and token files."""
