"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` applies them to the tables of a data
folder.  Nothing else in the package depends on this subpackage.

==================  ==========================================================
``tokens``          byte-level BPE encoding and decoding
``decontamination`` passages of evaluation sets found in documents
``quality``         quality scores from a factorisation machine
``language``        language identification by cross-parsing
``training_order``  token sequences written in a keyed random order
``near_duplicates`` near-duplicate groups by MinHash with exact verification
``repeats``         repeated byte strings found with suffix arrays
``neighbours``      approximate nearest neighbours by collision counting
``url_filter``      allow and block decisions for URLs
``secrets``         credentials found by one automaton for all rules
``ranking``         documents that fit each item of a query set best
``passages``        repeated passages of words, found by level-wise doubling
``codebooks``       short codes for vectors
==================  ==========================================================
"""
