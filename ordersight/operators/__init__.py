"""Distributed building blocks: ordered statistics, percentiles, bands, histograms, sketches."""
