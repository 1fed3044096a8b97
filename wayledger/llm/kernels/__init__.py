"""In-memory data structures that each task builds over a bounded subset of the rows."""
