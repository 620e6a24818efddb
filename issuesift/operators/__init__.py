"""DataFrame-to-DataFrame operators over events, labels and training rows."""
