"""Text corpus preprocessing for language model training.

Documents have ``doc_id`` (long) and ``text`` columns; web pages have ``page_id``, ``url`` and
``html``. Operators ignore other columns or pass them through unchanged. An input column is
overwritten only if its name matches one of the operator's output columns.

Code that runs in Python workers is pickled by value and shipped with each task, so executors
need NumPy and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
