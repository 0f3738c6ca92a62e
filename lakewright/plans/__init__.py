"""Business pipelines, with one package per domain.

Each package contains pure transformations, jobs that maintain lake tables, and a ``queries`` module
whose functions each run one job or report against a directory of source tables.
"""
