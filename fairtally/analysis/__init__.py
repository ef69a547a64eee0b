"""Analyses that support campaign scoring: rule impact, rule evasion and report reconciliation."""
