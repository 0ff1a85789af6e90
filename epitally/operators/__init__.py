"""DataFrame operators: increments, trends, rankings, statistics and clustering."""
