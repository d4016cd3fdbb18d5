"""Operators that prepare text corpora and embeddings for model training.

Functions of this package that run inside Spark's Python workers are pickled
by value, so executors need numpy, pandas and pyarrow but no copy of the
package.
"""

from panelcast.shipping import ship_with_tasks

ship_with_tasks(__name__)
