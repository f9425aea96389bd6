"""Operators that prepare text for training language models.

They clean a corpus (duplicate substrings, near-duplicates, toxic documents, benchmark contamination,
secrets), profile it (licences, token counts, fingerprints) and format it for training (chat examples,
packed sequences). Nothing else in the library depends on this package.

A document table has an integer `doc_id` column and a `text` column. All operators treat null text as
an empty string and read only their documented columns, regardless of how other columns are named.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
