"""Dataset cleaners and the queries built on the clean relations."""
