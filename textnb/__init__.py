"""Multinomial Naive Bayes text classification on Spark.

Train on labelled documents, score and label new ones, and audit the data and
models along the way.  Every step is a DataFrame operation built from Spark's
own functions:

* ``textnb.functions``: column expressions (key splitting, tokenizers, line cleaning);
* ``textnb.operators``: DataFrame-to-DataFrame steps (training, scoring, evaluation, audits);
* ``textnb.sources``: readers and writers (corpus trees, SequenceFiles, model stores);
* ``textnb.plans``: whole jobs over a folder of input tables;
* ``textnb.streaming``: Structured Streaming jobs over arriving messages and files.
"""
