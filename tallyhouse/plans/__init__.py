"""DataFrame plans for the silver, gold and report tables."""
