"""Operators that clean, compare, score, mix and pack text for language-model training."""
