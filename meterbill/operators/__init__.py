"""DataFrame-to-DataFrame operators of the billing engine."""
