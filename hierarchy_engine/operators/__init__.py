"""DataFrame-to-DataFrame operators over hierarchies, indexes and facts."""
