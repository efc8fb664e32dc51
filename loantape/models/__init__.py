"""Models trained on the panels and the filing index."""
