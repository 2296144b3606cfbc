"""Composable DataFrame transformations of the cohort analysis."""
