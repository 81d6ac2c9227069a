"""Query plan utilities for distributing large, skewed and iterative workloads across a cluster."""
