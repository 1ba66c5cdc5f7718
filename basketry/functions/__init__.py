"""Column-level building blocks: text, time and rule-measure expressions."""
