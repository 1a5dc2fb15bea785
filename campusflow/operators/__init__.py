"""DataFrame-to-DataFrame steps of the report and of the feed checks."""
