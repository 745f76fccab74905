"""DataFrame operators: cleaning, profiling, dimensions, marts, summaries, checks, reports."""
