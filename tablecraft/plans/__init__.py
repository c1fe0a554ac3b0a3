"""The two pipelines and their reports, composed from the operators."""
