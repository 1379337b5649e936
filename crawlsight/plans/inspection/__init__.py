"""Individual steps of the standard queries, for inspecting intermediate results."""
