"""Table builders, sinks and reports of the sales warehouse."""
