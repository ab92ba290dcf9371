"""DataFrame-to-DataFrame building blocks; each works with ``DataFrame.transform``."""
