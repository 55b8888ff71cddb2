"""Operators that turn a corpus of documents into training data for language models.

Operators read ``doc_id`` (an integer) and ``text``; some also read ``source`` or ``lang``. Reports return one row
per input row, including duplicates and rows with a null id, and ignore all other columns. Filters preserve the
input columns, regardless of their names. Empty input produces an empty result.
"""

from foresift.runtime import register_module_by_value

register_module_by_value(__name__)
