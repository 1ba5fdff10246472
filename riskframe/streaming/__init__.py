"""Incremental roll-ups of history tables read as streams."""
