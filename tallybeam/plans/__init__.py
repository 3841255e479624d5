"""Data products, organized into one package per subject area.

Each module first defines DataFrame transforms, which do not read or write tables. The entry points
follow: each takes ``(spark, source_dir)``, is named after its product, and publishes it if downstream
jobs or systems depend on it. Each package's ``sql`` folder has a plain reference query per product,
which the tests compare the output against.
"""
