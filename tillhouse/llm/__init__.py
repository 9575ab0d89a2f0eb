"""Text preprocessing for language model training: extraction, filtering, deduplication, counting and mixing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

* Text is never truncated. Null text is treated as empty, and an empty input produces an empty result.
* A null id is a valid id and sorts first. Rows with the same id and text are treated as one document and
  get the same result. Rows that share only the id are separate documents.
* Other columns are passed through or ignored, regardless of name. Output columns overwrite those of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
