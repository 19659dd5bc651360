"""Distributed analysis and querying of class hierarchies with multiple inheritance.

The library reads subclass edges and type facts from N-Triples lines, profiles
the hierarchy, encodes it as nested integer intervals or as a transitive
closure, and answers ``?x type C`` for whole workloads of concepts. Every step
is a DataFrame transformation, so Catalyst plans it and Spark distributes it.
"""

__version__ = "0.1.0"
