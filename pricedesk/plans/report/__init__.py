"""The daily price comparison report and the summaries derived from it."""
