"""Text corpus preprocessing for language model training.

Extraction: ``html_extraction``. Filtering: ``language_id``, ``line_labelling``,
``quality_grades`` and ``ngram_scoring``. Deduplication: ``imatch``, ``near_duplicates`` and
``repeated_spans``. Tokenization: ``sentence_pieces`` and ``packing``. ``plans`` applies these
stages to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
