"""Whole jobs as functions of (spark, base): they read the stored tables under ``base``,
compose the operators and return the result DataFrame."""
