"""Source table readers and storage for intermediate and final results."""
