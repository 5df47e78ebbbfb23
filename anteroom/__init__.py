"""Spark jobs that load, publish and analyze lobbying disclosures."""
