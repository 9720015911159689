"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

* null text is treated as empty, and long texts are never truncated;
* ids may be null or duplicated, and reports have one row per input row;
* other columns are ignored by reports and passed through by filters, regardless of their names;
* empty input produces empty output.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
