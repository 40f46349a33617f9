"""Reading the landed lake and landing new batches into it."""
