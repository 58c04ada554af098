"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns), the job that runs it over a data folder, and the
fixed settings that job uses.
"""

import sys

from pyspark import cloudpickle

# Executors receive the functions of this package with the tasks, so the package
# has to be installed only where the job starts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
