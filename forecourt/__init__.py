"""Spark jobs that clean, summarise and compare used-car listings.

The package is layered, and each layer imports only those before it:

* ``functions``: column expressions, such as number parsing and tokenizers.
* ``sources``: readers, writers and persisted tables.
* ``operators``: DataFrame transformations, such as cleaning and the tolerance join.
* ``plans``, ``streaming`` and ``learning``: end-to-end jobs.
"""

__version__ = "0.1.0"
