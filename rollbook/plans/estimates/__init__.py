"""Approximate queries using sketches and samples, for when exact results are too expensive."""
