"""DataFrame-to-DataFrame transformations. Every series is keyed by ``symbol``."""
