"""Credit risk: feature profiling and selection, default prediction and model evaluation."""
