"""Models and reports, defined as DataFrame transformations. Writing their output is handled by ``jobs``."""
