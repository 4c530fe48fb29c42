"""Benchmark decontamination: ``qgrams`` finds benchmark passages in text, and ``leaks`` applies it to a DataFrame."""
