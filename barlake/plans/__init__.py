"""Composed jobs: each chains operators with ``DataFrame.transform`` and ends in a layer write."""
