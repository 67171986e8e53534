"""Coverage analysis: companies' coverage periods, carriers and uncovered exposure."""
