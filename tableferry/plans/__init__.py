"""Jobs that combine operators and persist their results: individual migration stages and the end-to-end pipeline."""
