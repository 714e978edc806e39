"""DataFrame-to-DataFrame reports and checks. No I/O, no collect."""
