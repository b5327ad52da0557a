"""Reports on the ratings and the trained matrix: statistics, audiences, connected components, scores and drift."""
