"""Preparing a text corpus for language-model training: cleaning, duplicates, mixing, tokens, search and extraction."""
