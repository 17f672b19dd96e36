"""General-purpose DataFrame operations that are resilient to data skew."""
