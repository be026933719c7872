"""DataFrame-to-DataFrame building blocks of the panel jobs."""
