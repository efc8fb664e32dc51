"""DataFrame transformations that turn index lines and submissions into cleaned panels."""
