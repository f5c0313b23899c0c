"""Operators for preparing language-model training data: filtering, deduplication, scanning, mixing and encoding."""
