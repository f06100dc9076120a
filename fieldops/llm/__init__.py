"""Preparing text corpora for language-model training.

* ``vector_search``     -- exact top-k inner products by the threshold algorithm
* ``text_quality``      -- base rules and divergence from language references
* ``url_rules``         -- allow and block rules in a memory-mapped digest array
* ``packing``           -- length buckets with the least padding
* ``source_mixing``     -- sources mixed to target weights by order sampling
* ``near_duplicates``   -- exact n-gram Jaccard join by partition signatures
* ``perplexity``        -- Kneser-Ney models of trusted text and their thresholds
* ``word_model``        -- the one of them over word trigrams
* ``licences``          -- licence notices by Dice coefficient
* ``language_id``       -- a bidirectional recurrent network over bytes
* ``warc_derivatives``  -- metadata and plain-text records from crawl responses
* ``merkle_manifest``   -- a root digest of the dataset and every row's path to it
* ``conversation_trie`` -- prefixes that conversations share
* ``lattice_duplicates`` -- near-duplicate vectors by lattice hashing

``queries`` runs each of them over the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
