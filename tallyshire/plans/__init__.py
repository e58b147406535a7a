"""The jobs, by subject.

Each module has two layers. Transformations take and return DataFrames. Jobs, named after their
result, take a session and a data folder, read the tables and return the result; those that store,
quarantine or report something also take an ``output`` folder.
"""
