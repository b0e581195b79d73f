"""Reusable DataFrame operators: cleaning, enrichment, imputation, profiling,
outlier removal, sampling, feature encoding and models."""
