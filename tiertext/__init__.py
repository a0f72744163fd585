"""tiertext: two-level topic classification of large text collections on Spark.

The library loads labelled corpora, scrapes article text from stored search
responses and fetched pages, normalises and stems text, builds TF-IDF features
and trains flat and hierarchical multinomial Naive Bayes models.  Every step is
a DataFrame operation; Python runs on executors only for Porter stemming, HTML
paragraph extraction, vectorised model scoring and reading the hidden or empty
files that Spark's file readers skip.
"""

__version__ = "0.1.0"
