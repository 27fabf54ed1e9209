"""Reusable DataFrame transformations that prevent hot keys from overloading a single task."""
