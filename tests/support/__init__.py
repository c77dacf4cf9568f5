"""Shared test helpers for building synthetic rows, comparing results and inspecting query plans."""
