"""DataFrame-to-DataFrame building blocks of the tagging jobs."""
