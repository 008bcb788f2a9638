"""Query plan building blocks for skew handling and fault tolerance on large clusters."""
