"""Prepare text corpora for training language models.

Cleaning: `quality`, `toxicity`, `url_filter`. Deduplication: `simhash`, `substring_dedup`,
`decontamination`. Assembly: `chat`, `mixing`, `sharding`. Archives: `warc_writer`, `warc_reader`.

Documents are rows with a `doc_id` and a `text`. Every operator processes texts without truncation
and returns an empty result for empty input. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from footfall import errors

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
