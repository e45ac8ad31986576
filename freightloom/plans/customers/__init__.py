"""Customer activity and customer value."""
