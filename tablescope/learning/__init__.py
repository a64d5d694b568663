"""Models that predict a column of a typed table from its other columns."""
