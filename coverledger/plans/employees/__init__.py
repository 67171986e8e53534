"""Employee jobs: cleaning, enrichment, headcount reconciliation and entity resolution."""
