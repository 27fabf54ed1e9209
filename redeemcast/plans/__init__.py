"""End-to-end batch jobs composed from sources, operators, features and models."""
