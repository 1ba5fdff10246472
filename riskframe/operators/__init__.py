"""Generic DataFrame-to-DataFrame building blocks."""
