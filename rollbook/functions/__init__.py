"""Column expressions that behave the same in batch and streaming, with ANSI mode on or off."""
