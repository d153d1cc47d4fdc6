"""Operators that prepare text corpora for language-model training.

Their executor-side functions are shipped with the tasks, so the package need not be
installed on the executors.
"""

from vantage.shipping import ship_by_value

ship_by_value(__name__)
