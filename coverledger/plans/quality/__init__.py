"""Data quality: table checks, arrival monitoring, skew analysis and feed comparisons."""
