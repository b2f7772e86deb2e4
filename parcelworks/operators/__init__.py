"""DataFrame-to-DataFrame operators of the property pipeline."""
