"""Pipelines that compose the operators, and jobs that persist and publish their results."""
