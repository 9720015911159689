"""Jobs that orchestrate the operators and handle reads, writes and restart points."""
