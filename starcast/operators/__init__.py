"""DataFrame-to-DataFrame operators on ratings and predictions."""
