"""DataFrame operators that take key columns as arguments and stay parallel under key skew."""
