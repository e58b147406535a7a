"""Text corpus preparation for language-model training: filtering, deduplication and packing.

The text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They
read no other columns unless specified, so extra columns may have any name. Null text is treated as
empty. Ids may be null or duplicated; each operator documents how it handles such rows.
"""

from tallyshire.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
