"""DataFrame-to-DataFrame operators over the sales and returns facts."""
