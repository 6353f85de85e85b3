"""DataFrame-to-DataFrame operators of the fraud lake."""
