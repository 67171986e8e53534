"""Text corpus preprocessing for language model training.

- cleaning: ``quality``, ``line_dedup``, ``jaccard_join``
- annotation: ``toxicity``, ``personal_data``, ``language_model``, ``neighbours``
- dataset assembly: ``mixing``, ``packing``, ``token_files``

The operators take DataFrames. ``queries`` applies each of them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
