"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, an
operator returns its input rows with columns added. All operators handle edge cases the same way:

* Null text is treated as an empty string. Texts are never truncated.
* An output column overwrites an input column of the same name; all others pass through.
* Duplicate rows get identical results. Rows with the same ID but different text are separate
  documents.
* A row with a null ID is scored normally but is never compared with other rows.
* Empty input produces an empty result with the usual schema.

This package is pickled by value and shipped with each task, so executors only need the
third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
