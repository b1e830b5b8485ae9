"""DataFrame-in, DataFrame-out operators. They are table-agnostic and write no output."""
