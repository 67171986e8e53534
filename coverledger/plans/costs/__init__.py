"""Claim cost analysis: rolling totals, spike detection, and company and industry comparisons."""
