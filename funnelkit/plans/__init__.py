"""Multi-step plans: building and testing the stored layers, re-staging and merging shards, reports."""
