"""Billing runs: policies, storage of the four outputs, reruns and backfills."""
