"""Identity resolution: profile version history, account linking and fuzzy matching."""
