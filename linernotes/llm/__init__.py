"""Corpus preparation for language-model training, from crawled pages to packed token ids.

Documents are rows with ``doc_id`` and ``text``; pages are rows with ``page_id``, ``url`` and
``html``. Unless documented otherwise:

* Text is never truncated, and null text is treated as an empty string.
* Every input row is a separate document, even if its id is null or the row is a duplicate.
* Other columns are ignored, regardless of name. Filters pass them through unchanged.
* Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors can run this package's functions without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
