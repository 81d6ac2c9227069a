"""Models trained on the link graph and evaluated on held-out pages."""
