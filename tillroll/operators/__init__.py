"""Table-level operators: cleaning steps, data checks and analytic building blocks."""
