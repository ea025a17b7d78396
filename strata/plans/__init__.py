"""Table models, checks, reports and loads built from the operators."""
