"""Operators that prepare text for language-model training: filtering, deduplication, decontamination, packing."""
