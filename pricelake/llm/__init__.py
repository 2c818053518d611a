"""Operators that prepare large text, page and vector corpora for model training."""
