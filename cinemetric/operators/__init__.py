"""DataFrame-to-DataFrame operators. Each returns a lazy DataFrame."""
