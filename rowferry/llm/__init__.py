"""Text corpus preprocessing for language model training: filtering, deduplication, scanning, packing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise, null text
is treated as empty, null and duplicate ids are allowed, empty input produces empty output, and added columns
overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
