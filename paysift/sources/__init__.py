"""Reading and writing layers, reports, summaries, metrics and models."""
