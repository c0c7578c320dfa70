"""Text preprocessing for language-model training. Nothing else in the library imports this.

=================== ==========================================================================
``html_extraction`` Main-content extraction from web pages using per-host wrapper induction
``language_id``     Language identification using naive Bayes over character n-grams
``line_dedup``      Removal of lines duplicated across many sites
``near_dedup``      Near-duplicate clustering using SetSketch banding and exact verification
``fingerprints``    Fingerprints, span equality and common extensions using prefix hashes
``decontamination`` Detection of verbatim benchmark overlap using suffix arrays
``quality``         Quality scoring learned from heuristics, without manual labels
``ngram_model``     Log-probability under an n-gram model, stored as Elias-Fano tries
``mixing``          Temperature-weighted mixing of sources into a training stream
``chat``            Role sequence repair and chat template rendering
=================== ==========================================================================

Document tables have a ``text`` column and, where an operator needs one, an integer ``doc_id``.
``queries`` applies each operator to a directory of tables.
"""
