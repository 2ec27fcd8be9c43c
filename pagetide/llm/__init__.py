"""Operators that turn crawled pages and documents into training data for language models.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null id is a valid id and sorts last;
- every input row produces a result, including duplicate rows;
- extra columns are ignored regardless of name, and are preserved wherever input rows are passed through;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
