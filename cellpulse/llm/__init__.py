"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents or web pages, its
general function and the job ``(spark, data_dir) -> DataFrame`` that applies it
to the tables of a data folder:

* ``quality``          text quality scored by compression against good and bad text
* ``url_rules``        block and allow rules for page addresses
* ``decontamination``  benchmark items found inside documents
* ``token_counts``     exact histogram of encoded document lengths
* ``main_text``        the article text of web pages
* ``byte_bpe``         byte-level BPE token ids and their decoding
* ``personal_data``    spans of personal data
* ``fingerprints``     MinHash fingerprints and near-duplicate pairs
* ``jaccard_join``     exact n-gram Jaccard links and their groups
* ``language``         language identification
* ``packing``          documents as token pieces, packed into sequences
* ``periodic_runs``    words repeated over and over within a text
* ``whitening``        embeddings whitened by the covariance of their distinct values

Nothing outside this subpackage imports it.
"""
