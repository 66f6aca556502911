"""DataFrame operators shared across jobs. All remain exact and parallel under heavy key skew."""
