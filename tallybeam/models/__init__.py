"""Spark MLlib models built on the shared source tables.

Each model is trained on older rows and evaluated on newer ones, matching how it is used in production.
"""
