"""Cleaning pipelines, reports and analytics composed from the operators."""
