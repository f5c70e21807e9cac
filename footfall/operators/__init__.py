"""DataFrame transformations for analysing log lines and request records."""
